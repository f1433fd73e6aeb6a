WITH records AS (
    SELECT *,
           [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), nullif(raw, ''))
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM extract_lines
    WHERE dataset IN ('orders', 'order_items') AND line_no <> 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), loaded_orders AS (
    SELECT field[1] AS order_id, field[3] AS order_status, left(field[4], 7) AS month
    FROM records
    WHERE dataset = 'orders' AND len(field) = 8
      AND [strftime(try_cast(text AS TIMESTAMP), '%c') FOR text IN field[4:8]]
          IS NOT DISTINCT FROM field[4:8]
    QUALIFY line_id = min(line_id) OVER (PARTITION BY field[1])
), loaded_items AS (
    SELECT field[1] AS order_id, field[6]::DECIMAL(18, 2) AS price
    FROM records
    WHERE dataset = 'order_items' AND len(field) = 7
      AND strftime(try_cast(field[5] AS TIMESTAMP), '%c') IS NOT DISTINCT FROM field[5]
      AND (regexp_full_match(field[2], '-?[0-9]{1,9}')
          AND regexp_full_match(field[6], '-?[0-9]{1,16}([.][0-9]{1,2})?')
           AND regexp_full_match(field[7], '-?[0-9]{1,16}([.][0-9]{1,2})?')) IS NOT FALSE
)
SELECT month,
       count(DISTINCT order_id) AS total_orders,
       sum(price) AS monthly_revenue,
       (round(100 * sum(price) / count(price)) / 100)::DECIMAL(18, 2) AS avg_order_value
FROM loaded_items JOIN loaded_orders USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
