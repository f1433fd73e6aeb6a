WITH latest AS (
    SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT * EXCLUDE (update_id, changed_at), update_id AS last_update_id FROM latest
UNION ALL
SELECT *, NULL FROM market_orders ANTI JOIN latest USING (order_id)
