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
), loaded AS (
    SELECT dataset, field FROM keyed WHERE verdict = 'sound' AND NOT key_fails
), people AS (
    SELECT unnest(['before', 'after']) AS stage, customer_id, customer_unique_id, customer_state
    FROM customers
    UNION ALL
    SELECT 'after', field[1], field[2], field[5]
    FROM loaded
    WHERE dataset = 'customers' AND field[1] NOT IN (SELECT customer_id FROM customers)
), sales AS (
    SELECT unnest(['before', 'after']) AS stage, order_id, customer_id,
           strftime(order_purchase_timestamp, '%Y-%m') AS month
    FROM market_orders
    WHERE order_status = 'delivered'
    UNION ALL
    SELECT 'after', field[1], field[2], left(field[4], 7)
    FROM loaded
    WHERE dataset = 'orders' AND field[3] = 'delivered'
      AND field[1] NOT IN (SELECT order_id FROM market_orders)
), lines AS (
    SELECT unnest(['before', 'after']) AS stage, order_id, price FROM order_items
    UNION ALL
    SELECT 'after', field[1], try_cast(field[6] AS DECIMAL(18, 2))
    FROM loaded
    WHERE dataset = 'order_items'
), payments AS (
    SELECT unnest(['before', 'after']) AS stage, order_id, payment_value FROM order_payments
    UNION ALL
    SELECT 'after', field[1], try_cast(field[5] AS DECIMAL(18, 2))
    FROM loaded
    WHERE dataset = 'order_payments'
), standings AS (
    SELECT stage, count(DISTINCT order_id) AS orders, sum(payment_value) AS spend
    FROM payments JOIN sales USING (stage, order_id) JOIN people USING (stage, customer_id)
    GROUP BY stage, customer_unique_id, customer_state
)
SELECT stage, 'vw_monthly_kpi' AS view_name, month AS label, 1 AS view_rows,
       count(DISTINCT order_id) AS total_orders, sum(price) AS total_amount
FROM lines JOIN sales USING (stage, order_id)
GROUP BY ALL
UNION ALL
SELECT stage, 'vw_customer_segments',
       CASE WHEN orders >= 3 AND spend >= 500 THEN 'VIP'
            WHEN orders >= 2 OR spend >= 200 THEN 'Loyal'
            WHEN spend >= 100 THEN 'Promising'
            ELSE 'One-Time Buyer'
       END,
       count(*), sum(orders)::BIGINT, sum(spend)
FROM standings
GROUP BY ALL
