SELECT payment_method,
       count(*) AS transaction_count,
       sum(net_revenue)::DOUBLE AS total_revenue,
       round((sum(net_revenue) * 1000)::HUGEINT // count(net_revenue) / 10) / 100
           AS avg_transaction_value
FROM sales
GROUP BY payment_method
