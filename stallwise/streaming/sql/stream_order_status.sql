WITH latest AS (
    SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT *, round(10000 * order_count / sum(order_count) OVER ()) / 100 AS pct_of_total
FROM (SELECT order_status, count(*) AS order_count FROM latest GROUP BY ALL)
