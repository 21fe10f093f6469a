WITH active AS (
    SELECT DISTINCT customer_id, order_month, year(order_date) * 12 + month(order_date) AS month_no
    FROM sales
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), paced AS (
    SELECT *, month_no - lag(month_no) OVER own AS since, lead(month_no) OVER own - month_no AS ahead
    FROM active
    WINDOW own AS (PARTITION BY customer_id ORDER BY month_no)
), lapses AS (
    SELECT month_no + 1 AS month_no, count(*) AS lapsed
    FROM paced
    WHERE ahead IS DISTINCT FROM 1
    GROUP BY 1
)
SELECT order_month,
       count(*) AS active_customers,
       count(*) FILTER (since IS NULL) AS new_customers,
       count(*) FILTER (since = 1) AS retained_customers,
       count(*) FILTER (since > 1) AS returning_customers,
       coalesce(max(lapsed), 0) AS lapsed_customers
FROM paced LEFT JOIN lapses USING (month_no)
GROUP BY order_month
