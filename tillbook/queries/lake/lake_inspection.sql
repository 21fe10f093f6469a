SELECT category,
       count(*) AS row_count,
       count(*) FILTER (is_successful_sale) AS completed_orders,
       coalesce(sum(net_revenue), 0)::DOUBLE AS total_net_revenue,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       (SELECT count(*) FROM history) AS lake_rows
FROM history
WHERE category <> ''
GROUP BY category
