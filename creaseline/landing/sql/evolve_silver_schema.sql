-- uses: landed_lines, landed_headers, source_fields
WITH lines AS (
    FROM landed_lines JOIN (SELECT DISTINCT dataset, file_name FROM source_fields) USING (file_name)
    WHERE row_index >= 0
), places AS (
    SELECT file_id, lower(header) AS column_name, min(place) AS place FROM landed_headers GROUP BY ALL
), columns AS (
    SELECT dataset, column_name FROM source_fields
    UNION SELECT dataset, column_name FROM places JOIN (SELECT DISTINCT dataset, file_id FROM lines) USING (file_id)
), typed AS (
    SELECT dataset, file_id, row_index, column_name, column_type, trim(cells[place], ' ') AS text,
        try_cast(regexp_extract(text, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS BIGINT) AS digits,
        try_cast(regexp_extract(text, '^[\t-\r ]*([+-]?\d+)(\.0+)?[\t-\r ]*$', 1) AS BIGINT) AS number
    FROM lines JOIN columns USING (dataset)
    LEFT JOIN places USING (file_id, column_name)
    LEFT JOIN source_fields USING (dataset, column_name)
), records AS (
    SELECT dataset, file_id, row_index, max(number) FILTER (column_name = 'player_id') AS player_id,
        max(number) FILTER (column_name = 'team_id') AS team_id,
        max(number) FILTER (column_name = 'team_sk') AS team_sk,
        max(text) FILTER (column_name = 'team_name') AS team_name
    FROM typed
    GROUP BY dataset, file_id, row_index
), teams AS (
    FROM records WHERE dataset = 'teams'
    QUALIFY 1 = row_number() OVER (PARTITION BY team_id ORDER BY team_sk DESC, file_id DESC, row_index DESC)
), kept AS (
    FROM teams
    UNION ALL FROM records WHERE CASE dataset
        WHEN 'teams' THEN false
        WHEN 'player_match' THEN player_id <> -1
        WHEN 'ball_by_ball' THEN EXISTS (FROM teams)
        ELSE true
    END
)
SELECT dataset, column_name,
    CASE
        WHEN column_type IS NULL THEN 'string'
        WHEN column_name IN ('dob', 'match_date') THEN 'date'
        WHEN column_name IN ('team_batting', 'team_bowling') THEN 'bigint'
        WHEN column_name = 'win_margin' OR column_type = 'INTEGER' THEN 'int'
        WHEN column_type = 'VARCHAR' THEN 'string'
        ELSE lower(column_type)
    END AS dtype,
    column_type IS NULL AS is_extra, count(*) AS row_count,
    count(*) FILTER (CASE
        WHEN column_type IS NULL THEN text IS NOT NULL
        WHEN column_name IN ('dob', 'match_date')
            THEN regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(text, '%m/%d/%Y') IS NOT NULL
        WHEN column_name IN ('team_batting', 'team_bowling') THEN digits IS NOT NULL OR is_team
        WHEN column_name = 'win_margin' THEN try_cast(digits AS INT) IS NOT NULL
        WHEN column_type = 'VARCHAR' THEN text IS NOT NULL
        WHEN column_type = 'INTEGER' THEN try_cast(number AS INT) IS NOT NULL
        WHEN column_type = 'DOUBLE'
            THEN regexp_full_match(text, '[\t-\r ]*(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r ]*')
        WHEN dataset = 'ball_by_ball' AND regexp_matches(column_name, '^player_out|^fielders|sk$')
            AND column_name NOT LIKE '%team_sk' THEN number <> -1
        ELSE number IS NOT NULL
    END) AS n_values
FROM typed
SEMI JOIN kept USING (file_id, row_index)
LEFT JOIN (SELECT DISTINCT team_name AS text, true AS is_team FROM teams) USING (text)
WHERE NOT (dataset = 'player_match' AND column_name IN ('batting_status', 'bowling_status'))
GROUP BY dataset, column_name, column_type
