WITH pending AS (
    SELECT arrival_id, order_id, customer_id, received_at,
           received_at + INTERVAL 24 HOURS AS deadline
    FROM arrivals
    WHERE order_status = 'PENDING'
)
SELECT *
FROM pending
ANTI JOIN updates
    ON updates.order_id = pending.order_id
    AND order_status IN ('COMPLETED', 'CANCELLED', 'RETURNED')
    AND updates.received_at BETWEEN pending.received_at - INTERVAL 24 HOURS AND deadline
WHERE deadline < (SELECT max(received_at) FROM (FROM daily_orders UNION ALL BY NAME FROM order_updates))
