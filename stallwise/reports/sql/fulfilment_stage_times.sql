WITH stages AS (
    SELECT customer_state,
           unnest(['approval', 'handling', 'transit']) AS stage,
           unnest([epoch_us(order_approved_at - order_purchase_timestamp),
                   epoch_us(order_delivered_carrier_date - order_approved_at),
                   epoch_us(order_delivered_customer_date - order_delivered_carrier_date)])
                       AS micros
    FROM market_orders LEFT JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT customer_state, stage,
       count(*) AS total_orders,
       avg(micros) / 864e8 AS avg_days,
       quantile_cont(micros, 0.5) / 864e8 AS median_days,
       quantile_cont(micros, 0.9) / 864e8 AS p90_days
FROM stages
WHERE micros >= 0
GROUP BY ALL
