WITH stored AS (
    SELECT category, is_successful_sale AS sold, quantity, customer_id,
           if(is_successful_sale, net_revenue, NULL) AS earned
    FROM exported
)
SELECT category,
       count(*) AS lake_rows,
       sum(earned)::DOUBLE AS total_net_revenue,
       count(*) FILTER (sold) AS completed_orders,
       (sum(quantity) FILTER (sold))::BIGINT AS total_units_sold,
       round((sum(earned) * 1000)::HUGEINT // count(earned) / 10) / 100
           AS avg_order_value,
       count(DISTINCT customer_id) FILTER (sold) AS unique_customers
FROM stored
GROUP BY category
