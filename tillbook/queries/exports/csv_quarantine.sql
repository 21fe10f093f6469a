WITH files AS (
    SELECT file_id,
           [lower(cell) FOR cell IN cells] = (SELECT list(column_name) FROM (DESCRIBE raw_transactions))
               AS is_sound
    FROM export_cells
    WHERE is_header
)
SELECT file_id, line_no,
       CASE WHEN NOT is_sound THEN 'header'
            WHEN len(cells) <> 12 THEN 'cell_count'
            WHEN cells[7] NOT SIMILAR TO '(-?\d+(\.\d+)?)?' THEN 'unit_price'
            WHEN cells[8] <> '' AND quantity IS NULL THEN 'quantity'
            WHEN cells[9] NOT SIMILAR TO '(-?\d+(\.\d+)?)?' THEN 'discount_percent'
            WHEN cells[12] <> '' AND order_timestamp IS NULL THEN 'order_timestamp' END AS reason,
       line_text
FROM export_orders JOIN export_cells USING (file_id, line_no) JOIN files USING (file_id)
WHERE reason IS NOT NULL
