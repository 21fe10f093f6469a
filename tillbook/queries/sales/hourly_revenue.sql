SELECT order_hour, count(*) AS completed_orders, sum(net_revenue)::DOUBLE AS total_revenue
FROM sales
GROUP BY order_hour
