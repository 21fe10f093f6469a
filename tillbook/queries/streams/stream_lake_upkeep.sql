SELECT order_id, arrival_id, update_id, customer_id,
       if(erasure_requested_on IS NULL, customer_name, 'Unknown Customer') AS customer_name,
       if(erasure_requested_on IS NULL, city, 'Unknown City') AS city,
       nullif(category, '') AS category, order_status, order_timestamp,
       net_revenue::DOUBLE AS net_revenue
FROM (FROM arrivals UNION ALL BY NAME FROM updates)
    LEFT JOIN (SELECT customer_id, erasure_requested_on FROM customer_accounts) USING (customer_id)
WINDOW newest_first AS (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC)
QUALIFY row_number() OVER newest_first = 1 OR first(update_id) OVER newest_first IS NULL
