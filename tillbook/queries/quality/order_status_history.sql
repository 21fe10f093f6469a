WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS place,
           row_number() OVER (PARTITION BY order_id, order_status ORDER BY updated_at, update_id)
               AS place_in_status
    FROM (SELECT DISTINCT order_id, order_status, updated_at, update_id FROM updates)
), periods AS (
    SELECT order_id, order_status, min(place) AS first_place,
           min(updated_at) AS valid_from, count(*) AS update_count
    FROM numbered
    GROUP BY order_id, order_status, place - place_in_status
)
SELECT order_id, (row_number() OVER in_turn)::INTEGER AS period_no, order_status, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, update_count, valid_to IS NULL AS is_current
FROM periods
WINDOW in_turn AS (PARTITION BY order_id ORDER BY first_place)
