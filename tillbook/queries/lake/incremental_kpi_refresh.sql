SELECT order_date, category,
       count(*) AS completed_orders,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(net_revenue)::DOUBLE AS total_net_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM current_orders
WHERE is_successful_sale
GROUP BY order_date, category
