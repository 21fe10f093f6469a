WITH hours AS (
    SELECT local_time::DATE AS local_date, hour(local_time)::INTEGER AS local_hour,
           count(*) AS sold, coalesce(sum(net_revenue), 0) AS earned,
           count(*) FILTER (local_time::DATE <> order_date) AS shifted
    FROM (SELECT *, order_timestamp + INTERVAL 330 MINUTES AS local_time FROM sales)
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT local_date,
       sum(sold)::BIGINT AS completed_orders,
       sum(earned)::DOUBLE AS revenue,
       sum(shifted)::BIGINT AS shifted_orders,
       first(local_hour ORDER BY earned DESC, local_hour) AS peak_hour
FROM hours
GROUP BY local_date
