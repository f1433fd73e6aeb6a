WITH records AS (
    SELECT *,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM extract_lines
    WHERE dataset = 'customers' AND line_no <> 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT field[1] AS customer_id, field[2] AS customer_unique_id, field[3] AS customer_zip_code,
       field[4] AS customer_city, field[5] AS customer_state
FROM records
WHERE len(field) = 5 AND field[1] IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY field[1])
