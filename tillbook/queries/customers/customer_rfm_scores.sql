WITH customers AS (
    SELECT customer_id,
           (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(*) AS frequency,
           coalesce(sum(net_revenue), 0) AS spent,
           count(*) OVER () AS everyone
    FROM sales
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // everyone)::INTEGER AS m_score
FROM customers
