-- uses: dim_player
SELECT player_name, coalesce(sum(runs_scored), 0) / count(ball_id) * 100 AS strike_rate,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, count(ball_id) AS balls
FROM raw_ball_by_ball JOIN dim_player ON player_id = striker
GROUP BY player_id, player_name
HAVING balls >= 500
ORDER BY strike_rate DESC, player_id
LIMIT 10
