-- uses: raw_errors, numbered_deliveries, clean_teams, clean_player_match, team_texts, date_texts
WITH judged AS (
    SELECT errors.*, innings_no, over_id, ball_id,
        CASE
            WHEN field IN ('dob', 'match_date') THEN strftime(dates.date, '%Y-%m-%d')
            WHEN field IN ('team_batting', 'team_bowling') THEN teams.team_id::VARCHAR
        END AS cleaned,
        CASE dataset
            WHEN 'teams' THEN row_key NOT IN (SELECT team_sk FROM clean_teams)
            WHEN 'player_match' THEN row_key NOT IN (SELECT player_match_sk FROM clean_player_match)
        END AS is_dropped
    FROM raw_errors errors
    LEFT JOIN numbered_deliveries balls ON if(dataset = 'ball_by_ball', errors.row_no, NULL) = balls.row_no
    LEFT JOIN date_texts dates ON dates.text = bad_value
    LEFT JOIN team_texts teams ON teams.text = bad_value
)
SELECT dataset, row_key, innings_no, over_id, ball_id, field, error_type,
    CASE
        WHEN is_dropped THEN 'dropped'
        WHEN field NOT IN ('dob', 'match_date', 'team_batting', 'team_bowling') THEN 'kept'
        WHEN cleaned IS NULL THEN 'nulled'
        ELSE 'repaired'
    END AS outcome,
    if(outcome = 'repaired', cleaned, NULL) AS repaired_value, message
FROM judged
