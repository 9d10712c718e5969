-- uses: dim_player
SELECT player_name, count(*) FILTER (runs_scored = 4) AS fours, count(*) FILTER (runs_scored = 6) AS sixes,
    fours + sixes AS boundaries
FROM raw_ball_by_ball JOIN dim_player ON player_id = striker
GROUP BY player_id, player_name
ORDER BY boundaries DESC, player_id
LIMIT 10
