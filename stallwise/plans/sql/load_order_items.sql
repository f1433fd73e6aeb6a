WITH records AS (
    SELECT *,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM extract_lines
    WHERE dataset = 'order_items' AND line_no <> 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT field[1] AS order_id, field[2]::INTEGER AS order_item_id, field[3] AS product_id,
       field[4] AS seller_id, field[5]::TIMESTAMP AS shipping_limit_date,
       field[6]::DECIMAL(18, 2) AS price, field[7]::DECIMAL(18, 2) AS freight_value
FROM records
WHERE len(field) = 7
  AND strftime(try_cast(field[5] AS TIMESTAMP), '%c') IS NOT DISTINCT FROM field[5]
  AND (regexp_full_match(field[2], '-?[0-9]{1,9}')
      AND regexp_full_match(field[6], '-?[0-9]{1,16}([.][0-9]{1,2})?')
       AND regexp_full_match(field[7], '-?[0-9]{1,16}([.][0-9]{1,2})?')) IS NOT FALSE
