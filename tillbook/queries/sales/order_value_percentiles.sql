SELECT category,
       count(*) AS order_count,
       quantile_cont(net_revenue::DOUBLE, 0.25) AS p25,
       quantile_cont(net_revenue::DOUBLE, 0.50) AS p50,
       quantile_cont(net_revenue::DOUBLE, 0.75) AS p75,
       quantile_cont(net_revenue::DOUBLE, 0.99) AS p99
FROM sales
WHERE net_revenue IS NOT NULL
GROUP BY category
