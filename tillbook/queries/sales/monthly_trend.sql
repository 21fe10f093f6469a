WITH months AS (
    SELECT order_month, year(order_date) * 12 + month(order_date) AS month_no,
           count(*) AS completed_orders, sum(net_revenue) AS earned
    FROM sales
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, completed_orders,
       earned::DOUBLE AS revenue,
       (earned - sum(earned) OVER last_month)::DOUBLE AS revenue_change,
       round((sum(earned) OVER recent * 1000)::HUGEINT // count(earned) OVER recent / 10) / 100
           AS moving_avg_revenue
FROM months
WINDOW last_month AS (ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
       recent AS (ORDER BY month_no RANGE 2 PRECEDING)
