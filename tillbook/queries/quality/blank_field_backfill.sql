WITH offered AS (
    SELECT *,
           customer_id IS NOT NULL AND order_timestamp IS NOT NULL AS takes_part,
           (max((order_timestamp, customer_name))
               FILTER (takes_part AND customer_name <> 'Unknown Customer') OVER so_far)[2] AS name,
           (max((order_timestamp, city))
               FILTER (takes_part AND city <> 'Unknown City') OVER so_far)[2] AS place
    FROM history
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_timestamp NULLS FIRST)
), judged AS (
    SELECT *,
           customer_name = 'Unknown Customer' AND name IS NOT NULL AS name_backfilled,
           city = 'Unknown City' AND place IS NOT NULL AS city_backfilled
    FROM offered
)
SELECT order_id, customer_id, order_timestamp,
       if(name_backfilled, name, customer_name) AS customer_name,
       if(city_backfilled, place, city) AS city,
       name_backfilled, city_backfilled
FROM judged
