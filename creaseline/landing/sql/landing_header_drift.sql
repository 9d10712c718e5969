-- uses: landed_lines, landed_headers, source_fields
WITH files AS (
    SELECT file_id, file_name, count(*) - 1 AS affected_rows
    FROM landed_lines SEMI JOIN source_fields USING (file_name)
    GROUP BY ALL
)
SELECT file_id, header AS column_name, file_name, 'extra_forbidden' AS issue, affected_rows
FROM files JOIN landed_headers USING (file_id, file_name) ANTI JOIN source_fields USING (file_name, header)
UNION ALL
SELECT file_id, header, file_name, 'missing', affected_rows
FROM files JOIN source_fields USING (file_name) ANTI JOIN landed_headers USING (file_id, header)
WHERE required
