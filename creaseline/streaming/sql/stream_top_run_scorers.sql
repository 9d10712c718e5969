-- uses: dim_player
SELECT row_number() OVER (ORDER BY runs DESC, player_id)::INT AS position, player_id, player_name, runs
FROM (SELECT striker AS player_id, coalesce(sum(runs_scored), 0)::BIGINT AS runs FROM raw_ball_by_ball GROUP BY ALL)
JOIN dim_player USING (player_id)
QUALIFY position <= 10
