SELECT city,
       count(*) AS total_orders,
       sum(net_revenue)::DOUBLE AS city_revenue,
       round((sum(net_revenue) * 1000)::HUGEINT // count(net_revenue) / 10) / 100
           AS city_avg_order_value
FROM sales
WHERE city <> 'Unknown City'
GROUP BY city
ORDER BY sum(net_revenue) DESC NULLS LAST, city
LIMIT 5
