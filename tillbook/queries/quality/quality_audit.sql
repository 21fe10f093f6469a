WITH judged AS (
    SELECT *, coalesce(order_id IS NOT NULL AND quantity > 0 AND unit_price > 0, false) AS kept
    FROM raw_transactions
)
SELECT count(*) AS raw_rows,
       count(*) FILTER (kept) AS valid_rows,
       count(*) FILTER (NOT kept) AS dropped_rows,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity,
       count(*) FILTER (coalesce(unit_price, 0) <= 0) AS bad_price,
       count(*) FILTER (order_id IS NULL) AS missing_order_id,
       count(*) FILTER (kept AND coalesce(customer_name, '') = '') AS imputed_names,
       count(*) FILTER (kept AND coalesce(city, '') = '') AS imputed_cities,
       count(*) FILTER (kept AND coalesce(category, '') = '') AS missing_category,
       count(*) FILTER (kept AND order_status IS NULL) AS missing_status,
       count(*) FILTER (kept AND order_timestamp IS NULL) AS missing_timestamp,
       count(*) FILTER (kept AND order_status = 'COMPLETED' AND discount_percent IS NULL)
           AS completed_without_revenue
FROM judged
