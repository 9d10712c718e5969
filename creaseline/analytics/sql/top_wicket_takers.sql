-- uses: dim_player
SELECT player_name, coalesce(sum(bowler_wicket), 0)::BIGINT AS wickets
FROM raw_ball_by_ball JOIN dim_player ON player_id = bowler
GROUP BY player_id, player_name
ORDER BY wickets DESC, player_id
LIMIT 10
