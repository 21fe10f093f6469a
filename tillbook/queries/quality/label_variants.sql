WITH priced AS (
    SELECT category, product_name, city, payment_method, order_status,
           round(unit_price::DECIMAL(28, 6) * quantity, 2) AS gross
    FROM raw_transactions
    WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
)
SELECT column_name, spelling,
       first(spelling) OVER same_label AS usual_spelling,
       count(*) AS order_count,
       sum(gross)::DOUBLE AS gross_total
FROM (UNPIVOT priced ON COLUMNS(* EXCLUDE (gross)) INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling
WINDOW same_label AS (
    PARTITION BY column_name, regexp_extract_all(nfc_normalize(lower(spelling)), '[^ _]+')
    ORDER BY count(*) DESC, spelling
)
QUALIFY spelling <> usual_spelling
