WITH columns (column_position, column_name, data_type) AS (
    VALUES (1, 'order_id', 'string'), (2, 'customer_id', 'string'), (3, 'customer_name', 'string'),
           (4, 'city', 'string'), (5, 'product_name', 'string'), (6, 'unit_price', 'decimal(18,6)'),
           (7, 'quantity', 'int'), (8, 'discount_percent', 'decimal(9,6)'),
           (9, 'payment_method', 'string'), (10, 'order_status', 'string'),
           (11, 'order_timestamp', 'timestamp_ntz'), (12, 'gross_amount', 'decimal(28,2)'),
           (13, 'discount_amount', 'decimal(28,2)'), (14, 'net_revenue', 'decimal(28,2)'),
           (15, 'is_successful_sale', 'boolean'), (16, 'order_date', 'date'),
           (17, 'order_month', 'string'), (18, 'order_hour', 'int'), (19, 'category', 'string')
), stored AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (nullif(category, '') AS category) FROM history)
), cells AS (
    UNPIVOT stored ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, column_position, data_type,
       (SELECT count(*) FROM history) AS row_count,
       (SELECT count(*) FROM history) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_position, data_type
