-- uses: dim_player
SELECT player_name, coalesce(sum(runs_scored), 0)::BIGINT AS runs
FROM raw_ball_by_ball JOIN dim_player ON player_id = striker
GROUP BY player_id, player_name
ORDER BY runs DESC, player_id
LIMIT 10
