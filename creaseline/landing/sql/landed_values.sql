-- uses: landed_lines, landed_headers, source_fields
-- Every data line's text for each expected column, from the first header of that name in any case.
WITH places AS (
    SELECT file_id, lower(header) AS column_name, min(place) AS place FROM landed_headers GROUP BY ALL
)
SELECT dataset, file_id, arrived_at, row_index, column_name, cells[place] AS value
FROM landed_lines JOIN source_fields USING (file_name) LEFT JOIN places USING (file_id, column_name)
WHERE row_index >= 0
