WITH sides AS (
    SELECT *, (order_timestamp::DATE, coalesce(category, '')) AS scope,
           round(unit_price::DECIMAL(28, 6) * quantity, 2)::DECIMAL(28, 2) AS gross,
           if(order_status = 'COMPLETED', gross - round(gross * discount_percent, 2), 0) AS earned
    FROM (SELECT *, raw AS content, -1 AS side FROM raw_transactions AS raw
          UNION ALL
          SELECT *, corrected, 1 FROM restated_orders AS corrected)
    WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    QUALIFY max(side) OVER (PARTITION BY scope) = 1
)
SELECT order_id,
       CASE WHEN min(side) = 1 THEN 'added' WHEN max(side) = -1 THEN 'removed' ELSE 'changed' END
           AS change_type,
       count(*) FILTER (side = -1) AS old_rows,
       count(*) FILTER (side = 1) AS new_rows,
       coalesce(sum(side * earned), 0)::DOUBLE AS revenue_change
FROM sides
GROUP BY order_id
HAVING list(content ORDER BY content) FILTER (side = -1)
       IS DISTINCT FROM list(content ORDER BY content) FILTER (side = 1)
