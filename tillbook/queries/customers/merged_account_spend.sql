WITH RECURSIVE members AS (
    SELECT customer_id, customer_id AS surviving_id, 0 AS hops
    FROM customer_accounts
    WHERE merged_into IS NULL OR merged_into = customer_id
       OR merged_into NOT IN (SELECT customer_id FROM customer_accounts)
    UNION ALL
    SELECT account.customer_id, surviving_id, hops + 1
    FROM customer_accounts AS account JOIN members ON merged_into = members.customer_id
    WHERE merged_into <> account.customer_id
), spend AS (
    SELECT customer_id, sum(net_revenue) AS spent FROM sales GROUP BY customer_id
)
SELECT customer_id, surviving_id, hops,
       coalesce(spent, 0)::DOUBLE AS own_spend,
       if(surviving_id IS NULL, NULL, sum(coalesce(spent, 0)) OVER (PARTITION BY surviving_id))
           ::DOUBLE AS combined_spend
FROM customer_accounts
LEFT JOIN members USING (customer_id)
LEFT JOIN spend USING (customer_id)
