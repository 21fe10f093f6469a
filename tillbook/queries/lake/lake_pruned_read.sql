SELECT order_id, category, product_name, order_status, order_date,
       net_revenue::DOUBLE AS net_revenue
FROM history
WHERE category = 'Books'
