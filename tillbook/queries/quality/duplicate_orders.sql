SELECT order_id,
       count(*) AS row_count,
       count(DISTINCT raw) AS distinct_versions,
       concat_ws(',',
                 if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
                 if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
                 if(count(DISTINCT [city]) > 1, 'city', NULL),
                 if(count(DISTINCT [category]) > 1, 'category', NULL),
                 if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
                 if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
                 if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
                 if(count(DISTINCT [discount_percent]) > 1, 'discount_percent', NULL),
                 if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL),
                 if(count(DISTINCT [order_status]) > 1, 'order_status', NULL),
                 if(count(DISTINCT [order_timestamp]) > 1, 'order_timestamp', NULL))
           AS conflicting_columns
FROM raw_transactions AS raw
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
