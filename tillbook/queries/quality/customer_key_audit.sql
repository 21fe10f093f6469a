SELECT raw.customer_id,
       account.customer_id IS NOT NULL AS has_account,
       count(*) AS order_rows,
       count(*) FILTER (nullif(raw.customer_name, '') <> nullif(account.customer_name, ''))
           AS name_mismatches,
       count(*) FILTER (order_timestamp::DATE < signup_date) AS orders_before_signup
FROM raw_transactions AS raw
LEFT JOIN customer_accounts AS account ON raw.customer_id = account.customer_id
GROUP BY raw.customer_id, account.customer_id
HAVING NOT has_account OR name_mismatches > 0 OR orders_before_signup > 0
