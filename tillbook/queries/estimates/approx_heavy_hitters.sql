WITH counted AS (
    SELECT customer_id, product_name, city
    FROM raw_transactions
    WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
)
SELECT dimension, dimension_value, count(*) AS approx_orders
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME dimension VALUE dimension_value)
WHERE dimension_value <> ''
GROUP BY dimension, dimension_value
HAVING count(*) * 200 >= (SELECT count(*) FROM counted)
