WITH revenues AS (
    SELECT time_bucket(INTERVAL 6 HOURS, order_timestamp) - to_hours(earlier) AS window_start,
           category, product_name, coalesce(sum(net_revenue), 0) AS earned
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM arrivals)
    WHERE is_successful_sale AND received_at <= order_timestamp + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT window_start, category, product_name, earned::DOUBLE AS product_revenue,
       (dense_rank() OVER (PARTITION BY window_start, category ORDER BY earned DESC))::INTEGER
           AS rank_in_category
FROM revenues
QUALIFY rank_in_category <= 2
