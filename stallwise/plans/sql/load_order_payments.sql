WITH records AS (
    SELECT *,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM extract_lines
    WHERE dataset = 'order_payments' AND line_no <> 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT field[1] AS order_id, field[2]::INTEGER AS payment_sequential, field[3] AS payment_type,
       field[4]::INTEGER AS payment_installments, field[5]::DECIMAL(18, 2) AS payment_value
FROM records
WHERE len(field) = 5
  AND (regexp_full_match(field[2], '-?[0-9]{1,9}') AND regexp_full_match(field[4], '-?[0-9]{1,9}')
       AND regexp_full_match(field[5], '-?[0-9]{1,16}([.][0-9]{1,2})?')) IS NOT FALSE
