SELECT category,
       isodow(order_date)::INTEGER AS iso_weekday,
       count(*) AS order_count,
       count(*) FILTER (is_successful_sale) AS completed_orders,
       sum(net_revenue)::DOUBLE AS revenue
FROM history
GROUP BY ALL
