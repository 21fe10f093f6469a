WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, order_date, product_name
    FROM sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL
), pairs AS (
    SELECT a.product_name, b.product_name AS partner, count(*) AS shared
    FROM items AS a JOIN items AS b USING (customer_id, order_date)
    GROUP BY ALL
), partners AS (
    SELECT product_name,
           first(partner ORDER BY shared DESC, partner) FILTER (partner <> product_name)
               AS best_partner
    FROM pairs
    GROUP BY product_name
), links AS (
    SELECT product_name AS here, best_partner AS there FROM partners WHERE best_partner IS NOT NULL
    UNION
    SELECT best_partner, product_name FROM partners WHERE best_partner IS NOT NULL
), connected AS (
    SELECT product_name, product_name AS member FROM partners
    UNION
    SELECT product_name, there FROM connected JOIN links ON member = here
)
SELECT product_name, best_partner, min(member) AS group_name, count(*) AS group_size
FROM partners JOIN connected USING (product_name)
GROUP BY product_name, best_partner
