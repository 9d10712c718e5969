-- uses: date_texts, team_texts
SELECT raw.* REPLACE (
    batting.team_id AS team_batting, bowling.team_id AS team_bowling, dates.date AS match_date,
    trim(extra_type, ' ') AS extra_type, trim(out_type, ' ') AS out_type,
    nullif(player_out, -1) AS player_out, nullif(fielders, -1) AS fielders,
    nullif(striker_match_sk, -1) AS striker_match_sk, nullif(strikersk, -1) AS strikersk,
    nullif(nonstriker_match_sk, -1) AS nonstriker_match_sk, nullif(nonstriker_sk, -1) AS nonstriker_sk,
    nullif(fielder_match_sk, -1) AS fielder_match_sk, nullif(fielder_sk, -1) AS fielder_sk,
    nullif(bowler_match_sk, -1) AS bowler_match_sk, nullif(bowler_sk, -1) AS bowler_sk,
    nullif(playerout_match_sk, -1) AS playerout_match_sk, nullif(player_out_sk, -1) AS player_out_sk
)
FROM raw_ball_by_ball raw
LEFT JOIN team_texts batting ON batting.text = team_batting
LEFT JOIN team_texts bowling ON bowling.text = team_bowling
LEFT JOIN date_texts dates ON dates.text = match_date
