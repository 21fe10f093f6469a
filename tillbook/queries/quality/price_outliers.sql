WITH priced AS (
    SELECT *, median(unit_price::DECIMAL(28, 7)) OVER (PARTITION BY category, product_name) AS usual
    FROM history
)
SELECT order_id, category, product_name,
       unit_price::DOUBLE AS unit_price, usual::DOUBLE AS median_price,
       if(priced.unit_price > usual, 'high', 'low') AS direction
FROM priced
WHERE priced.unit_price > usual * 10 OR priced.unit_price < usual * 0.1
