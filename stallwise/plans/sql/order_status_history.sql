WITH steps AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS step,
           row_number() OVER (PARTITION BY order_id, order_status ORDER BY changed_at, update_id)
               AS step_in_status
    FROM (SELECT DISTINCT * FROM order_updates)
), runs AS (
    SELECT order_id, order_status, min(step) AS first_step, min(changed_at) AS valid_from,
           count(*) AS update_count
    FROM steps
    GROUP BY order_id, order_status, step - step_in_status
)
SELECT order_id, (row_number() OVER history)::INTEGER AS period_no, order_status,
       valid_from, lead(valid_from) OVER history AS valid_to, update_count
FROM runs
WINDOW history AS (PARTITION BY order_id ORDER BY first_step)
