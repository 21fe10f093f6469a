WITH files AS (
    SELECT file_id,
           first([lower(cell) FOR cell IN cells]) FILTER (is_header) AS names,
           count(*) FILTER (NOT is_header AND NOT is_blank) AS data_lines,
           (SELECT list(column_name) FROM (DESCRIBE raw_transactions)) AS declared
    FROM export_cells
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN names = declared THEN 'match'
            WHEN list_sort(names) = list_sort(declared) THEN 'reordered'
            ELSE 'different' END AS verdict,
       len(names)::INTEGER AS header_columns,
       coalesce(array_to_string([name FOR name IN declared IF name NOT IN names], ','), '')
           AS missing_columns,
       coalesce(array_to_string([name FOR name IN names IF name NOT IN declared], ','), '')
           AS unexpected_columns,
       data_lines
FROM files
