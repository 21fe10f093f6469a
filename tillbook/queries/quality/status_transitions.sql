WITH steps AS (
    SELECT * FROM arrivals QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY order_id)
    UNION ALL BY NAME
    SELECT DISTINCT * FROM updates
), moves AS (
    SELECT order_id, lag(order_status) OVER in_turn AS from_status, order_status AS to_status,
           (epoch_us(updated_at) - epoch_us(order_timestamp)) / 3.6e9 AS age_hours
    FROM steps
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER in_turn > 1
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(age_hours) AS avg_age_hours, max(age_hours) AS max_age_hours
FROM moves
WHERE from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
