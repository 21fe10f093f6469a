SELECT arrival_id, customer_id, customer_name, order_id, net_revenue::DOUBLE AS net_revenue,
       (sum(arrivals.net_revenue) OVER so_far)::DOUBLE AS running_total_spend
FROM arrivals
WHERE is_successful_sale
WINDOW so_far AS (PARTITION BY customer_id ORDER BY received_at, arrival_id)
QUALIFY customer_name <> 'Unknown Customer'
