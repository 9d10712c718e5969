-- uses: landed_values, landed_headers, source_fields, raw_cells
WITH roles AS (
    SELECT dataset, column_name, position, is_text, column_type, list_contains(CASE dataset
        WHEN 'teams' THEN ['team_id']
        WHEN 'players' THEN ['player_id']
        WHEN 'matches' THEN ['match_id']
        WHEN 'player_match' THEN ['match_id', 'player_id']
        ELSE ['match_id', 'innings_no', 'over_id', 'ball_id']
    END, column_name) AS is_key
    FROM source_fields
    WHERE column_name NOT IN ('team_sk', 'player_sk', 'match_sk', 'player_match_sk', 'playermatch_key')
), cells AS (
    SELECT roles.*, file_id, row_index,
        try_cast(regexp_extract(value, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS BIGINT) AS number,
        CASE column_type
            WHEN 'VARCHAR' THEN nullif(trim(value, ' '), '')
            WHEN 'INTEGER' THEN try_cast(number AS INT)::VARCHAR
            ELSE number::VARCHAR
        END AS typed
    FROM (
        SELECT dataset, file_id, row_index, column_name, value FROM landed_values
        UNION ALL SELECT dataset, NULL, row_no, column_name, value FROM raw_cells
    ) JOIN roles USING (dataset, column_name)
), keys AS (
    SELECT dataset, file_id, row_index, if(count(typed) = count(*), string_agg(typed ORDER BY position), NULL) AS key
    FROM cells
    WHERE is_key
    GROUP BY ALL
), held AS (
    SELECT DISTINCT dataset, key, column_name, coalesce(typed, '') AS shown
    FROM (FROM cells WHERE file_id IS NULL) JOIN (FROM keys WHERE file_id IS NULL) USING (dataset, row_index)
), changes AS (
    SELECT file_id, row_index, string_agg(column_name ORDER BY position) AS names
    FROM (SELECT *, coalesce(typed, '') AS shown FROM cells JOIN keys USING (dataset, file_id, row_index))
    SEMI JOIN (SELECT file_id, lower(header) AS column_name FROM landed_headers) USING (file_id, column_name)
    ANTI JOIN held USING (dataset, key, column_name, shown)
    GROUP BY ALL
)
SELECT file_id, row_index, dataset,
    CASE
        WHEN key IS NULL THEN 'unkeyed'
        WHEN is_held IS NULL THEN 'new'
        WHEN names IS NULL THEN 'known'
        ELSE 'changed'
    END AS status,
    if(status = 'changed', names, NULL) AS changed_columns
FROM keys
LEFT JOIN (SELECT DISTINCT dataset, key, true AS is_held FROM held) USING (dataset, key)
LEFT JOIN changes USING (file_id, row_index)
WHERE file_id IS NOT NULL
