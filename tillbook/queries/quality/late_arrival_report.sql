SELECT *, order_rows / sum(order_rows) OVER (PARTITION BY delivery_date) AS share_of_delivery
FROM (
    SELECT received_at::DATE AS delivery_date,
           (received_at::DATE - order_date)::INTEGER AS days_late,
           count(*) AS order_rows,
           coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue
    FROM arrivals
    GROUP BY 1, 2
)
