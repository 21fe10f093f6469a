WITH days AS (
    SELECT received_at::DATE AS release_date FROM daily_orders
    UNION
    SELECT received_at::DATE FROM order_updates
), released AS (
    SELECT release_date, nullif(category, '') AS category, customer_id, net_revenue, is_successful_sale
    FROM days JOIN (FROM history UNION ALL BY NAME FROM arrivals UNION ALL BY NAME FROM updates)
        ON coalesce(received_at::DATE <= release_date, true)
    WINDOW newest_first AS (
        PARTITION BY release_date, order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    )
    QUALIFY row_number() OVER newest_first = 1 OR first(update_id) OVER newest_first IS NULL
)
SELECT release_date, category, count(*) AS lake_rows,
       count(*) FILTER (is_successful_sale) AS completed_orders,
       (sum(net_revenue) FILTER (is_successful_sale))::DOUBLE AS total_net_revenue,
       count(DISTINCT customer_id) FILTER (is_successful_sale) AS unique_customers
FROM released
GROUP BY release_date, category
