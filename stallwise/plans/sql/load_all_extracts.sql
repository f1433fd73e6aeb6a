WITH layouts (dataset, kinds, keyed) AS (
    -- One letter per field: string, time, integer or money.
    VALUES ('customers', 'sssss', true), ('orders', 'sssttttt', true),
           ('order_items', 'sisstmm', false), ('order_payments', 'sisim', false)
), records AS (
    SELECT *,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM extract_lines JOIN layouts USING (dataset)
), checked AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE kinds[i]
                WHEN 't' THEN strftime(try_cast(field[i] AS TIMESTAMP), '%c')
                              IS NOT DISTINCT FROM field[i]
                WHEN 'i' THEN regexp_full_match(field[i], '-?[0-9]{1,9}')
                WHEN 'm' THEN regexp_full_match(field[i], '-?[0-9]{1,16}([.][0-9]{1,2})?')
            END FOR i IN generate_series(1, len(kinds))] AS fits,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN len(field) <> len(kinds) OR NOT well_quoted THEN 'malformed'
                WHEN list_contains(fits, false) THEN 'bad_value'
                ELSE 'sound'
           END AS verdict
    FROM records
), keyed AS (
    SELECT *, keyed AND (field[1] IS NULL OR line_id > min(line_id) OVER rivals) AS key_fails
    FROM checked
    WINDOW rivals AS (PARTITION BY dataset, verdict, field[1])
)
SELECT dataset, file_name,
       count(*) FILTER (verdict <> 'header') AS data_lines,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'sound' AND key_fails) AS bad_key,
       count(*) FILTER (verdict = 'sound' AND NOT key_fails) AS loaded
FROM keyed
GROUP BY ALL
