WITH items AS (
    SELECT DISTINCT customer_id, order_date, product_name
    FROM sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets FROM items
)
SELECT a.product_name AS product_a, b.product_name AS product_b,
       count(*) AS pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM items)
           / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b USING (customer_id, order_date)
WHERE a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets
HAVING count(*) >= 2
