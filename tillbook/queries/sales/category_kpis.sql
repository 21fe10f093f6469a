SELECT category,
       sum(net_revenue)::DOUBLE AS total_net_revenue,
       count(*) AS completed_orders,
       sum(quantity)::BIGINT AS total_units_sold,
       round((sum(net_revenue) * 1000)::HUGEINT // count(net_revenue) / 10) / 100
           AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY category
