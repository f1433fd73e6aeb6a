WITH records AS (
    SELECT *,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM extract_lines
    WHERE dataset = 'orders' AND line_no <> 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT field[1] AS order_id, field[2] AS customer_id, field[3] AS order_status,
       field[4]::TIMESTAMP AS order_purchase_timestamp,
       field[5]::TIMESTAMP AS order_approved_at,
       field[6]::TIMESTAMP AS order_delivered_carrier_date,
       field[7]::TIMESTAMP AS order_delivered_customer_date,
       field[8]::TIMESTAMP AS order_estimated_delivery_date
FROM records
WHERE len(field) = 8 AND field[1] IS NOT NULL
  -- A time is sound if it is written exactly as it would be printed.
  AND [strftime(try_cast(text AS TIMESTAMP), '%c') FOR text IN field[4:8]]
      IS NOT DISTINCT FROM field[4:8]
QUALIFY line_id = min(line_id) OVER (PARTITION BY field[1])
