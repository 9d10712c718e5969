-- uses: landed_values
WITH lines AS (
    SELECT file_id, row_index, map(list(column_name), list(value)) AS cell,
        map(list(column_name), list(regexp_extract(value, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1))) AS digits
    FROM landed_values
    WHERE dataset = 'ball_by_ball'
    GROUP BY ALL
)
SELECT file_id, row_index, try_cast(digits['match_id'] AS BIGINT) AS match_id,
    try_cast(digits['over_id'] AS INT) AS over_id, try_cast(digits['ball_id'] AS INT) AS ball_id,
    try_cast(digits['innings_no'] AS INT) AS innings_no, cell['team_batting'] AS team_batting,
    cell['team_bowling'] AS team_bowling, try_cast(digits['runs_scored'] AS INT) AS runs_scored,
    try_cast(digits['extra_runs'] AS INT) AS extra_runs, try_cast(digits['wides'] AS INT) AS wides,
    try_cast(digits['noballs'] AS INT) AS noballs, cell['out_type'] AS out_type,
    try_cast(digits['bowler_wicket'] AS INT) AS bowler_wicket, cell['match_date'] AS match_date,
    try_cast(digits['season'] AS INT) AS season, try_cast(digits['striker'] AS BIGINT) AS striker,
    try_cast(digits['bowler'] AS BIGINT) AS bowler, try_cast(digits['player_out'] AS BIGINT) AS player_out,
    try_cast(digits['matchdatesk'] AS INT) AS matchdatesk
FROM lines
