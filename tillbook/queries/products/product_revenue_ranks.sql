SELECT category, product_name,
       sum(net_revenue)::DOUBLE AS product_revenue,
       (rank() OVER best_first)::INTEGER AS rank_with_gaps,
       (dense_rank() OVER best_first)::INTEGER AS rank_in_category
FROM sales
GROUP BY category, product_name
WINDOW best_first AS (PARTITION BY category ORDER BY sum(net_revenue) DESC NULLS LAST)
