SELECT coalesce(sale.category, entry.category) AS category,
       coalesce(sale.product_name, entry.product_name) AS product_name,
       CASE WHEN entry.category IS NULL THEN 'unlisted'
            WHEN order_id IS NULL THEN 'unsold'
            ELSE 'sold' END AS listing,
       list_price::DOUBLE AS list_price,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(net_revenue), 0)::DOUBLE AS product_revenue,
       count(*) FILTER (unit_price < entry.list_price) AS orders_below_list
FROM sales AS sale
FULL JOIN product_catalog AS entry
    ON sale.category = entry.category AND sale.product_name = entry.product_name
GROUP BY 1, 2, 3, 4
