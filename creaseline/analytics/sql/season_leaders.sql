-- uses: dim_player
SELECT season, board, row_number() OVER (PARTITION BY season, board ORDER BY total DESC, player_id)::INT AS position,
    player_id, player_name, total
FROM (
    SELECT season, 'runs' AS board, striker AS player_id, coalesce(sum(runs_scored), 0)::BIGINT AS total
    FROM raw_ball_by_ball GROUP BY ALL
    UNION ALL SELECT season, 'wickets', bowler, coalesce(sum(bowler_wicket), 0)::BIGINT
    FROM raw_ball_by_ball GROUP BY ALL
) JOIN dim_player USING (player_id)
WHERE season IS NOT NULL
QUALIFY position <= 10
