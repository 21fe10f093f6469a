WITH days AS (
    SELECT category, order_date, order_month, coalesce(sum(net_revenue), 0) AS earned
    FROM sales
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
), looking_back AS (
    SELECT day.category, day.order_date, other.earned,
           day.order_date - other.order_date AS age,
           day.order_month = other.order_month AS same_month
    FROM days AS day
    JOIN days AS other ON day.category IS NOT DISTINCT FROM other.category
    WHERE day.order_date - other.order_date BETWEEN 0 AND 30
)
SELECT category, order_date,
       (sum(earned) FILTER (age = 0))::DOUBLE AS revenue,
       round((sum(earned) FILTER (age < 7) * 1000)::HUGEINT // 7 / 10) / 100 AS avg_revenue_7d,
       coalesce(sum(earned) FILTER (age = 7), 0)::DOUBLE AS revenue_week_before,
       (sum(earned) FILTER (same_month))::DOUBLE AS month_to_date
FROM looking_back
GROUP BY category, order_date
