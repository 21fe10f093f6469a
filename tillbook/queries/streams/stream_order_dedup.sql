SELECT * REPLACE (unit_price::DOUBLE AS unit_price, discount_percent::DOUBLE AS discount_percent)
FROM daily_orders SEMI JOIN arrivals USING (arrival_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, arrival_id) = 1
