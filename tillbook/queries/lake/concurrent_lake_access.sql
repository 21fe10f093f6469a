SELECT order_id, customer_id, customer_name, city, product_name,
       unit_price::DOUBLE AS unit_price, quantity, discount_percent::DOUBLE AS discount_percent,
       payment_method, order_status, order_timestamp,
       gross_amount::DOUBLE AS gross_amount, discount_amount::DOUBLE AS discount_amount,
       net_revenue::DOUBLE AS net_revenue, is_successful_sale, order_date, order_month, order_hour,
       nullif(category, '') AS category, arrival_id, update_id
FROM current_orders
