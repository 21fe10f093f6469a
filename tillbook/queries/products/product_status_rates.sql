WITH products AS (
    SELECT category, product_name, count(*) AS order_count,
           count(*) FILTER (order_status = 'RETURNED') AS returned,
           count(*) FILTER (order_status = 'CANCELLED') AS cancelled,
           sum(order_value) FILTER (order_status IN ('RETURNED', 'CANCELLED')) AS lost
    FROM history
    GROUP BY category, product_name
)
SELECT category, product_name, order_count,
       returned / order_count AS return_rate,
       cancelled / order_count AS cancel_rate,
       sum(returned) OVER peers / sum(order_count) OVER peers AS category_return_rate,
       coalesce(lost, 0)::DOUBLE AS lost_revenue
FROM products
WINDOW peers AS (PARTITION BY category)
