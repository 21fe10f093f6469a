WITH published AS (
    SELECT *
    FROM (SELECT DISTINCT received_at::DATE AS snapshot_date FROM order_updates)
    JOIN updates ON received_at::DATE <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, order_id ORDER BY updated_at DESC, update_id DESC
    ) = 1
)
SELECT snapshot_date, order_status, count(*) AS order_count,
       coalesce(sum(net_revenue), 0)::DOUBLE AS net_revenue
FROM published
GROUP BY snapshot_date, order_status
