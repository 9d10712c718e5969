-- uses: landed_lines, landed_headers
SELECT file_id, place AS position, header AS column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(value) = count(try_cast(regexp_extract(value, '^[+-]?\d+$') AS INT)) THEN 'int'
        WHEN count(value) = count(try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, ' *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS n_values
FROM (
    SELECT file_id, place, header, if(row_index >= 0, cells[place], NULL) AS value
    FROM landed_headers JOIN landed_lines USING (file_id)
)
GROUP BY file_id, place, header
