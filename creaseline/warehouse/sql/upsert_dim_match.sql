-- uses: dim_match, landed_values
WITH lines AS (
    SELECT file_id, arrived_at, row_index, map(list(column_name), list(trim(value, ' '))) AS cell
    FROM landed_values
    WHERE dataset = 'matches'
    GROUP BY ALL
), updates AS (
    SELECT try_cast(regexp_extract(cell['match_id'], '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS BIGINT) AS match_id,
        cell['team1'], cell['team2'],
        try_strptime(regexp_extract(cell['match_date'], '^\d{1,2}/\d{1,2}/\d{4}$'), '%m/%d/%Y')::DATE,
        try_cast(regexp_extract(cell['season_year'], '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS INT),
        cell['venue_name'], cell['city_name'], cell['toss_winner'], cell['match_winner'], cell['toss_name'],
        cell['win_type'], try_cast(regexp_extract(cell['win_margin'], '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS INT),
        cell['outcome_type'], cell['manofmach'], file_id
    FROM lines
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY arrived_at DESC, file_id DESC, row_index DESC) = 1
)
SELECT *, NULL::BIGINT AS file_id FROM dim_match ANTI JOIN updates USING (match_id)
UNION ALL SELECT * FROM updates
