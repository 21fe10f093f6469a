WITH spaced AS (
    SELECT *, coalesce(order_timestamp > lag(order_timestamp) OVER own + INTERVAL 30 MINUTES, true)
                  AS opens_session
    FROM arrivals
    WHERE customer_id IS NOT NULL AND received_at <= order_timestamp + INTERVAL 24 HOURS
    WINDOW own AS (PARTITION BY customer_id ORDER BY order_timestamp)
), numbered AS (
    SELECT *, count_if(opens_session) OVER (PARTITION BY customer_id ORDER BY order_timestamp)
                  AS session_no
    FROM spaced
)
SELECT customer_id, min(order_timestamp) AS session_start, max(order_timestamp) AS session_end,
       count(*) AS order_count, sum(gross_amount)::DOUBLE AS gross_total
FROM numbered
GROUP BY customer_id, session_no
