WITH times (order_id, customer_id, status, purchase, approval, carrier, delivery, estimate) AS (
    SELECT * FROM market_orders
), tests AS (
    SELECT order_id,
           approval < purchase AS approval_before_purchase,
           carrier < approval AS carrier_before_approval,
           delivery < carrier AS delivery_before_carrier,
           delivery < purchase AS delivery_before_purchase,
           estimate < purchase AS estimate_before_purchase,
           purchase IS NULL AS no_purchase_time,
           status = 'delivered' AND delivery IS NULL AS delivered_without_date,
           status IS DISTINCT FROM 'delivered' AND delivery IS NOT NULL AS date_without_delivered
    FROM times
)
SELECT order_id, problem
FROM (UNPIVOT tests ON COLUMNS(* EXCLUDE (order_id)) INTO NAME problem VALUE found)
WHERE found
