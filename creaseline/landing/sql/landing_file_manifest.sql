-- uses: landed_lines, source_fields
WITH sizes AS (
    SELECT file_id, len(head.cells)::INT AS width, count(*) - 1 AS data_rows,
        count(*) FILTER (len(line.cells) < len(head.cells)) AS short_rows,
        count(*) FILTER (len(line.cells) > len(head.cells)) AS long_rows
    FROM landed_lines head JOIN landed_lines line USING (file_id)
    WHERE head.row_index = -1
    GROUP BY ALL
)
SELECT file_id, dataset,
    CASE WHEN dataset IS NULL THEN 'unknown' WHEN data_rows > 0 THEN 'ready' ELSE 'empty' END AS status,
    coalesce(width, 0) AS column_count, coalesce(data_rows, 0) AS data_rows, coalesce(short_rows, 0) AS short_rows,
    coalesce(long_rows, 0) AS long_rows
FROM landing_files
LEFT JOIN (SELECT DISTINCT dataset, file_name FROM source_fields) USING (file_name)
LEFT JOIN sizes USING (file_id)
