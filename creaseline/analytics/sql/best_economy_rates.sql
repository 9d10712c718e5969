-- uses: dim_player
SELECT player_name, conceded / (balls / 6) AS economy, conceded, balls
FROM (
    SELECT bowler, coalesce(sum(runs_scored::BIGINT + wides + noballs), 0)::BIGINT AS conceded, count(ball_id) AS balls
    FROM raw_ball_by_ball
    GROUP BY bowler
) JOIN dim_player ON player_id = bowler
WHERE balls >= 500
ORDER BY economy, player_id
LIMIT 10
