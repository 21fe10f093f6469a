WITH judged AS (
    SELECT order_timestamp::DATE AS order_date,
           coalesce(order_id, '') = '' AS order_id,
           coalesce(customer_id, '') = '' AS customer_id,
           coalesce(customer_name, '') = '' AS customer_name,
           coalesce(city, '') = '' AS city,
           coalesce(category, '') = '' AS category,
           coalesce(product_name, '') = '' AS product_name,
           coalesce(unit_price, 0) <= 0 AS unit_price,
           coalesce(quantity, 0) <= 0 AS quantity,
           discount_percent IS NULL AS discount_percent,
           coalesce(payment_method, '') = '' AS payment_method,
           coalesce(order_status, '') = '' AS order_status
    FROM raw_transactions
), days AS (
    SELECT order_date, count(*) AS order_rows, column_name, count(*) FILTER (is_gap) AS gap_rows
    FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE order_date) INTO NAME column_name VALUE is_gap)
    GROUP BY order_date, column_name
), compared AS (
    SELECT *, sum(gap_rows) OVER other_days / sum(order_rows) OVER other_days AS usual_share
    FROM days
    WINDOW other_days AS (
        PARTITION BY column_name ORDER BY order_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT *,
       coalesce(gap_rows > order_rows * usual_share + 5 * sqrt(order_rows * usual_share + 1), false)
           AS is_drift
FROM compared
