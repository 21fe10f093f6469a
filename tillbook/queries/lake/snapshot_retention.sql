WITH kept AS (
    SELECT DISTINCT received_at::DATE AS snapshot_date FROM order_updates ORDER BY 1 DESC LIMIT 3
), published AS (
    SELECT *
    FROM kept JOIN updates ON received_at::DATE <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, order_id ORDER BY updated_at DESC, update_id DESC
    ) = 1
)
SELECT snapshot_date, order_id, update_id, customer_id,
       if(erasure_requested_on IS NULL, published.customer_name, 'Unknown Customer') AS customer_name,
       if(erasure_requested_on IS NULL, city, 'Unknown City') AS city,
       nullif(category, '') AS category, order_status, order_timestamp
FROM published LEFT JOIN customer_accounts USING (customer_id)
