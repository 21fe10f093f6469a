WITH placed AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM sales
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
           date_diff('month', first_date, order_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(net_revenue), 0)::DOUBLE AS revenue
    FROM placed
    GROUP BY ALL
)
SELECT cohort_month, cell.months_since, cell.active_customers,
       start.active_customers AS cohort_size,
       cell.active_customers / start.active_customers AS retention,
       cell.revenue
FROM cells AS cell JOIN cells AS start USING (cohort_month)
WHERE start.months_since = 0
