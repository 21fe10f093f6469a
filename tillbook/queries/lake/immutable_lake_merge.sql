WITH days AS (
    SELECT DISTINCT received_at::DATE AS merge_date FROM order_updates
), outcomes AS (
    SELECT merge_date, order_id,
           bool_or(received_at::DATE = merge_date) AS is_delivered,
           bool_or(received_at::DATE < merge_date) AS was_updated,
           first(received_at::DATE ORDER BY updated_at DESC, update_id DESC) = merge_date AS wins,
           first(net_revenue ORDER BY updated_at DESC, update_id DESC) AS revenue
    FROM days JOIN updates ON received_at::DATE <= merge_date
    GROUP BY merge_date, order_id
), compared AS (
    SELECT *, if(was_updated, 1, coalesce(original_rows, 0)) AS rows_before
    FROM outcomes LEFT JOIN (
        SELECT order_id, count(*) AS original_rows, sum(net_revenue) AS original_revenue
        FROM history GROUP BY order_id
    ) USING (order_id)
)
SELECT merge_date,
       count(*) FILTER (is_delivered AND rows_before = 0) AS inserted_orders,
       count(*) FILTER (wins AND rows_before > 0) AS updated_orders,
       count(*) FILTER (is_delivered AND NOT wins) AS stale_orders,
       coalesce(sum(rows_before) FILTER (wins), 0)::BIGINT AS superseded_rows,
       ((SELECT count(*) FROM history) + count(order_id) - coalesce(sum(original_rows), 0))::BIGINT
           AS lake_rows,
       ((SELECT coalesce(sum(net_revenue), 0) FROM history) + coalesce(sum(revenue), 0)
           - coalesce(sum(original_revenue), 0))::DOUBLE AS total_net_revenue
FROM days LEFT JOIN compared USING (merge_date)
GROUP BY merge_date
