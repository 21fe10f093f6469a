SELECT category, sum(net_revenue)::DOUBLE AS revenue
FROM sales
GROUP BY category
