SELECT category,
       CASE WHEN discount_percent IS NULL THEN 'unknown'
            WHEN discount_percent NOT BETWEEN 0 AND 1 THEN 'invalid'
            WHEN discount_percent > 0.25 THEN 'high'
            WHEN discount_percent > 0.10 THEN 'medium'
            WHEN discount_percent > 0 THEN 'low'
            ELSE 'none' END AS discount_band,
       count(*) AS completed_orders,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(gross_amount)::DOUBLE AS gross_total,
       sum(gross_amount - net_revenue)::DOUBLE AS discount_total,
       sum(net_revenue)::DOUBLE AS total_net_revenue
FROM sales
GROUP BY ALL
