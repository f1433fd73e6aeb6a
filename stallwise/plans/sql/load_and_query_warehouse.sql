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
), amounts AS (
    SELECT field[1] AS order_id,
           count(*) FILTER (dataset = 'order_items') AS items,
           sum(try_cast(field[6] AS DECIMAL(18, 2))) FILTER (dataset = 'order_items') AS goods,
           count(*) FILTER (dataset = 'order_payments') AS payments,
           sum(try_cast(field[5] AS DECIMAL(18, 2))) FILTER (dataset = 'order_payments') AS paid
    FROM loaded
    GROUP BY ALL
)
SELECT buyer.field[5] AS customer_state, sale.field[3] AS order_status,
       count(*) AS total_orders,
       sum(items)::BIGINT AS item_count, sum(goods) AS item_revenue,
       sum(payments)::BIGINT AS payment_count, sum(paid) AS total_payment
FROM loaded AS sale
     JOIN amounts ON order_id = sale.field[1]
     LEFT JOIN (FROM loaded WHERE dataset = 'customers') AS buyer ON buyer.field[1] = sale.field[2]
WHERE sale.dataset = 'orders'
GROUP BY ALL
