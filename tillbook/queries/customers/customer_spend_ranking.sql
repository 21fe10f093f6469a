WITH customers AS (
    SELECT customer_id, coalesce(sum(net_revenue), 0) AS spent
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id,
       spent::DOUBLE AS total_spend,
       rank() OVER (ORDER BY spent DESC) AS spend_rank,
       (sum(spent) OVER (ORDER BY spent DESC))::DOUBLE AS cumulative_spend,
       cumulative_spend / nullif(sum(spent) OVER (), 0) AS cumulative_share
FROM customers
