WITH deliveries AS (
    SELECT raw.received_at::DATE AS delivery_date,
           count(*) AS raw_rows,
           count(kept.arrival_id) AS valid_rows,
           count(*) - count(kept.arrival_id) AS dropped_rows,
           count(DISTINCT (order_date, nullif(kept.category, '')))
               FILTER (kept.arrival_id IS NOT NULL) AS partitions_touched
    FROM daily_orders AS raw LEFT JOIN arrivals AS kept ON raw.arrival_id = kept.arrival_id
    GROUP BY 1
)
SELECT *, (sum(valid_rows) OVER (ORDER BY delivery_date))::BIGINT AS lake_rows_after
FROM deliveries
