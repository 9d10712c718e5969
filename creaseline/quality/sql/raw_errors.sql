-- uses: raw_cells, source_fields
SELECT dataset, row_no, row_key, column_name AS field, value AS bad_value,
    CASE
        WHEN bare IS NULL OR bare IN ('', 'N/A', 'NA', 'null', 'NULL') OR (form = 'float' AND bare LIKE '%nan')
            THEN if(required, form || '_type', NULL)
        WHEN form = 'int' AND NOT regexp_full_match(bare, '[+-]?\d+(\.0+)?') THEN 'int_parsing'
        WHEN form = 'date' AND NOT regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4}') THEN 'value_error'
        WHEN non_negative AND try_cast(bare AS INT) < 0 THEN 'value_error'
    END AS error_type,
    CASE
        WHEN error_type LIKE '%type' THEN 'a value is required'
        WHEN error_type = 'int_parsing' THEN 'not a whole number'
        WHEN form = 'date' THEN 'not a date written as M/D/YYYY'
        ELSE 'below zero'
    END AS message
FROM (
    SELECT *, if(is_text, regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), value) AS bare
    FROM raw_cells JOIN source_fields USING (dataset, column_name)
)
WHERE error_type IS NOT NULL
