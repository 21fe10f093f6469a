SELECT customer_id, customer_name, order_id, order_timestamp,
       net_revenue::DOUBLE AS net_revenue,
       (sum(sale.net_revenue) OVER so_far)::DOUBLE AS running_total_spend
FROM sales AS sale
WINDOW so_far AS (
    PARTITION BY customer_id
    ORDER BY order_timestamp NULLS FIRST, order_id, sale.net_revenue NULLS FIRST, customer_name
    ROWS UNBOUNDED PRECEDING
)
QUALIFY customer_name <> 'Unknown Customer'
