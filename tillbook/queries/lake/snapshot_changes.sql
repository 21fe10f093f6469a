WITH delivered AS (
    SELECT * FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_id DESC) = 1
)
SELECT updated.order_id,
       if(delivered.order_id IS NULL, 'added', 'changed') AS change_type,
       delivered.order_status AS status_before,
       updated.order_status AS status_after,
       (coalesce(updated.net_revenue, 0) - coalesce(delivered.net_revenue, 0))::DOUBLE
           AS revenue_change
FROM current_orders AS updated
LEFT JOIN delivered ON delivered.order_id = updated.order_id
WHERE updated.update_id IS NOT NULL
