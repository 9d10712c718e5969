-- uses: raw_cells, source_fields
SELECT dataset, column_name,
    if(is_text, regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'NaN') AS marker,
    count(*) AS n_rows
FROM raw_cells JOIN source_fields USING (dataset, column_name)
WHERE if(is_text, marker IN ('', 'N/A', 'NA', 'null', 'NULL'), value LIKE '%nan')
GROUP BY ALL
