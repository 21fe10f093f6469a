WITH annotated AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap,
           count(*) OVER (PARTITION BY customer_id, category) AS in_category
    FROM sales
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       count(*) AS completed_orders,
       coalesce(sum(net_revenue), 0)::DOUBLE AS total_spend,
       min(order_timestamp) AS first_order_at,
       max(order_timestamp) AS last_order_at,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days,
       first(category ORDER BY in_category DESC, category) FILTER (category IS NOT NULL)
           AS favourite_category
FROM annotated
GROUP BY customer_id
