SELECT * REPLACE (unit_price::DOUBLE AS unit_price, discount_percent::DOUBLE AS discount_percent),
       count(*) OVER (PARTITION BY order_id) AS source_rows
FROM raw_transactions AS raw
WHERE order_id IS NOT NULL AND quantity > 0 AND raw.unit_price > 0
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_timestamp DESC, customer_id DESC, customer_name DESC, city DESC, category DESC,
             product_name DESC, raw.unit_price DESC, quantity DESC, raw.discount_percent DESC,
             payment_method DESC, order_status DESC
) = 1
