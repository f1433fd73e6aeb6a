WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, row_number() OVER () AS row_no,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered_lines AS (
    SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no, row_no
    FROM docs
), lines AS (
    SELECT *,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                               '[\x09-\x0D\p{Z}\p{P}]+', ' ', 'g'), ' ') AS plain
    FROM numbered_lines
    WHERE line_words > 0
), hosts AS (
    SELECT source, count(DISTINCT body) AS host_documents FROM docs GROUP BY ALL
), counted_lines AS (
    SELECT lines.*, host_documents,
           count(DISTINCT content) OVER (PARTITION BY lines.source, plain) AS line_documents
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), passage_lines AS (
    SELECT *, line_documents > 5 AS shared,
           count(*) FILTER (line_documents <= 5)
               OVER (PARTITION BY row_no ORDER BY line_no) AS passage
    FROM counted_lines
), judged_lines AS (
    SELECT *,
           shared AND (line_documents > 0.002 * host_documents
               OR sum(line_words) OVER (PARTITION BY row_no, passage, shared) >= 5) AS removed
    FROM passage_lines
), line_counts AS (
    SELECT doc_id,
           count(*) - count(DISTINCT line) AS dup_lines,
           count(*) FILTER (removed) AS removed_lines,
           sum(line_words) FILTER (removed) AS removed_words
    FROM judged_lines
    GROUP BY ALL
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM places
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated_places AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM phrases
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words FROM repeated_places GROUP BY ALL
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(dup_lines, 0) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND coalesce(n_words - removed_words >= greatest(50, 0.2 * n_words), true) AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
