SELECT order_date, nullif(category, '') AS category, count(*) AS row_count,
       coalesce(sum(net_revenue), 0)::DOUBLE AS total_net_revenue
FROM history
GROUP BY 1, 2
