WITH latest AS (
    SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, update_id DESC
), ended AS (
    SELECT *, coalesce(order_delivered_customer_date, (SELECT max(changed_at) FROM order_updates))
               AS ended_at
    FROM latest
)
SELECT order_id,
       if(order_delivered_customer_date IS NULL, 'overdue', 'delivered_late') AS alert,
       epoch_us(ended_at - order_estimated_delivery_date) / 864e8 AS days_late
FROM ended
WHERE ended_at > order_estimated_delivery_date AND (order_status IN ('canceled', 'unavailable'))
    IS NOT TRUE
