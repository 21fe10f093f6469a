WITH withdrawn AS (
    SELECT day FROM (SELECT DISTINCT received_at::DATE AS day FROM order_updates)
    QUALIFY row_number() OVER (ORDER BY day) = (count(*) OVER () + 1) // 2
), decided AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
        AND received_at::DATE = (FROM withdrawn)
), restored AS (
    SELECT * FROM updates
    WHERE received_at::DATE <> (FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
), original AS (
    SELECT order_id, count(*) AS row_count, sum(net_revenue) AS net_revenue
    FROM history GROUP BY order_id
)
SELECT order_id, decided.update_id AS withdrawn_update_id, restored.update_id AS restored_update_id,
       if(restored.update_id IS NULL, coalesce(row_count, 0), 1) AS rows_after,
       (coalesce(if(restored.update_id IS NULL, original.net_revenue, restored.net_revenue), 0)
           - coalesce(decided.net_revenue, 0))::DOUBLE AS revenue_change
FROM decided LEFT JOIN restored USING (order_id) LEFT JOIN original USING (order_id)
