WITH sorted AS (
    SELECT *,
           CASE WHEN order_status IN ('CANCELLED', 'RETURNED', 'PENDING') THEN order_status
                WHEN is_successful_sale IS NOT true THEN 'other'
                WHEN discount_percent IS NULL THEN 'unknown'
                ELSE 'earned' END AS fate
    FROM history
)
SELECT order_month,
       sum(gross_amount)::DOUBLE AS gross_total,
       sum(if(fate = 'CANCELLED', gross_amount, 0))::DOUBLE AS cancelled_gross,
       sum(if(fate = 'RETURNED', gross_amount, 0))::DOUBLE AS returned_gross,
       sum(if(fate = 'PENDING', gross_amount, 0))::DOUBLE AS pending_gross,
       sum(if(fate = 'other', gross_amount, 0))::DOUBLE AS other_gross,
       sum(if(fate = 'unknown', gross_amount, 0))::DOUBLE AS unknown_discount_gross,
       sum(if(fate = 'earned', discount_amount, 0))::DOUBLE AS discounts,
       sum(if(fate = 'earned', order_value, 0))::DOUBLE AS net_revenue
FROM sorted
GROUP BY order_month
