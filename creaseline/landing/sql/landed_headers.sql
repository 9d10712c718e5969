-- uses: landed_lines
SELECT file_id, file_name, generate_subscripts(cells, 1)::INT AS place, unnest(cells) AS header
FROM landed_lines
WHERE row_index = -1
