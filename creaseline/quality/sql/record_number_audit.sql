-- uses: clean_ball_by_ball
WITH pointers AS (
    SELECT column_name, record, expected_id,
        CASE WHEN column_name LIKE '%match_sk' THEN 'player_match' WHEN column_name LIKE '%team_sk' THEN 'teams'
            ELSE 'players' END AS dataset
    FROM clean_ball_by_ball UNPIVOT INCLUDE NULLS ((record, expected_id) FOR column_name IN (
        (strikersk, striker) AS strikersk, (striker_match_sk, striker) AS striker_match_sk,
        (nonstriker_sk, non_striker) AS nonstriker_sk, (nonstriker_match_sk, non_striker) AS nonstriker_match_sk,
        (bowler_sk, bowler) AS bowler_sk, (bowler_match_sk, bowler) AS bowler_match_sk,
        (fielder_sk, fielders) AS fielder_sk, (fielder_match_sk, fielders) AS fielder_match_sk,
        (player_out_sk, player_out) AS player_out_sk, (playerout_match_sk, player_out) AS playerout_match_sk,
        (battingteam_sk, team_batting) AS battingteam_sk, (bowlingteam_sk, team_bowling) AS bowlingteam_sk
    ))
), records (dataset, record, id, is_there) AS (
    SELECT 'teams', team_sk, team_id, true FROM raw_teams
    UNION ALL SELECT 'players', player_sk, player_id, true FROM raw_players
    UNION ALL SELECT 'player_match', player_match_sk, player_id, true FROM raw_player_match
)
SELECT column_name, dataset, count(is_there) FILTER (id IS NOT DISTINCT FROM expected_id) AS matching_rows,
    count(is_there) FILTER (id IS DISTINCT FROM expected_id) AS other_id_rows,
    count(*) - count(is_there) AS no_record_rows
FROM pointers LEFT JOIN records USING (dataset, record)
WHERE record <> -1
GROUP BY ALL
