WITH stored AS (
    SELECT history.* REPLACE (
        if(erasure_requested_on IS NULL, history.customer_name, 'Unknown Customer') AS customer_name,
        if(erasure_requested_on IS NULL, city, 'Unknown City') AS city
    )
    FROM history LEFT JOIN customer_accounts USING (customer_id)
)
SELECT order_id, customer_id, customer_name, city, product_name,
       unit_price::DOUBLE AS unit_price, quantity, discount_percent::DOUBLE AS discount_percent,
       payment_method, order_status, order_timestamp,
       gross_amount::DOUBLE AS gross_amount, discount_amount::DOUBLE AS discount_amount,
       net_revenue::DOUBLE AS net_revenue, is_successful_sale, order_date, order_month, order_hour,
       nullif(category, '') AS category
FROM stored
