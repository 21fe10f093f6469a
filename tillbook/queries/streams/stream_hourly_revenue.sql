SELECT date_trunc('hour', order_timestamp) AS hour_start, category,
       count(*) AS completed_orders, sum(net_revenue)::DOUBLE AS total_revenue
FROM arrivals
WHERE is_successful_sale AND received_at <= order_timestamp + INTERVAL 24 HOURS
GROUP BY ALL
