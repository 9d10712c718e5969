-- uses: landed_lines, landed_headers, source_fields, landing_header_drift
SELECT file_id, row_index, header AS field,
    CASE
        WHEN bare IS NULL OR bare IN ('', 'N/A', 'NA', 'null', 'NULL') OR (form = 'float' AND bare = 'NaN')
            THEN if(required, form || '_type', NULL)
        WHEN form = 'int' AND NOT regexp_full_match(bare, '[+-]?\d+(\.0+)?') THEN 'int_parsing'
        WHEN form = 'float' AND NOT regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN 'float_parsing'
        WHEN form = 'date' AND NOT regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4}') THEN 'value_error'
        WHEN non_negative AND regexp_matches(bare, '^-.*[1-9]') THEN 'value_error'
    END AS error_type
FROM (
    SELECT file_id, row_index, header, form, required, non_negative, cells[place] AS value,
        regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare
    FROM landed_lines JOIN landed_headers USING (file_id, file_name) JOIN source_fields USING (file_name, header)
    WHERE row_index >= 0
)
WHERE error_type IS NOT NULL
UNION ALL
SELECT file_id, row_index, column_name, issue
FROM landed_lines JOIN landing_header_drift USING (file_id) WHERE row_index >= 0
