-- uses: dim_player
SELECT player_id, player_name, count(*) FILTER (1 IN (caught, caught_and_bowled)) AS catches,
    count(*) FILTER (caught = 1 AND keeper_catch = 1) AS keeper_catches,
    count(*) FILTER (stumped = 1) AS stumpings, count(*) FILTER (run_out = 1) AS run_outs
FROM (SELECT *, CASE WHEN caught_and_bowled = 1 THEN bowler ELSE fielders END AS player_id FROM raw_ball_by_ball)
LEFT JOIN dim_player USING (player_id)
WHERE player_id <> -1 AND 1 IN (caught, caught_and_bowled, stumped, run_out)
GROUP BY ALL
