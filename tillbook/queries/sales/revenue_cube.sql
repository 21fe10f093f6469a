SELECT grouping(category, payment_method, order_month)::INTEGER AS rollup_level,
       category, payment_method, order_month,
       count(*) AS completed_orders,
       sum(net_revenue)::DOUBLE AS total_net_revenue,
       round((sum(net_revenue) * 1000)::HUGEINT // count(net_revenue) / 10) / 100
           AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY CUBE (category, payment_method, order_month)
HAVING count(*) > 0
