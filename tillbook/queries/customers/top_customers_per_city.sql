WITH customers AS (
    SELECT city, customer_id, coalesce(sum(net_revenue), 0) AS spent
    FROM sales
    WHERE customer_id IS NOT NULL AND city <> 'Unknown City'
    GROUP BY city, customer_id
)
SELECT city, customer_id,
       spent::DOUBLE AS customer_revenue,
       (dense_rank() OVER (PARTITION BY city ORDER BY spent DESC))::INTEGER AS rank_in_city,
       spent::DOUBLE / nullif(sum(spent) OVER (PARTITION BY city), 0) AS city_share
FROM customers
QUALIFY rank_in_city <= 2
