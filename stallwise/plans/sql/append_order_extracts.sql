WITH records AS (
    SELECT *,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM extract_lines
    WHERE dataset = 'orders' AND line_no <> 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT *, NULL::BIGINT AS source_line_id FROM market_orders
UNION ALL
SELECT field[1], field[2], field[3], field[4]::TIMESTAMP, field[5]::TIMESTAMP, field[6]::TIMESTAMP,
       field[7]::TIMESTAMP, field[8]::TIMESTAMP, line_id
FROM records ANTI JOIN market_orders ON field[1] = order_id
WHERE len(field) = 8 AND field[1] IS NOT NULL
  -- A time is sound if it is written exactly as it would be printed.
  AND [strftime(try_cast(text AS TIMESTAMP), '%c') FOR text IN field[4:8]]
      IS NOT DISTINCT FROM field[4:8]
QUALIFY line_id = min(line_id) OVER (PARTITION BY field[1])
