SELECT account.customer_id IS NOT NULL AS has_account, segment, home_city,
       count(*) AS completed_orders,
       count(DISTINCT sale.customer_id) AS unique_customers,
       sum(net_revenue)::DOUBLE AS total_net_revenue
FROM sales AS sale
LEFT JOIN customer_accounts AS account ON sale.customer_id = account.customer_id
GROUP BY ALL
