SELECT customer_id, order_id, order_timestamp,
       net_revenue::DOUBLE AS net_revenue,
       count(*) OVER span AS orders_30d,
       coalesce(sum(sale.net_revenue) OVER span, 0)::DOUBLE AS spend_30d
FROM sales AS sale
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW span AS (
    PARTITION BY customer_id ORDER BY order_timestamp
    RANGE (INTERVAL 720 HOURS - INTERVAL 1 MICROSECOND) PRECEDING
)
