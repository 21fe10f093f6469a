SELECT order_id, update_id, nullif(category, '') AS category, order_status, quantity, order_date,
       net_revenue::DOUBLE AS net_revenue
FROM current_orders
