-- uses: dim_player
SELECT striker AS player_id, player_name, count(DISTINCT match_id) AS matches,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, count(ball_id) AS balls,
    count(*) FILTER (runs_scored = 4) AS fours, count(*) FILTER (runs_scored = 6) AS sixes,
    coalesce(outs, 0) AS dismissals, runs / nullif(balls, 0) * 100 AS strike_rate, runs / outs AS average
FROM raw_ball_by_ball
LEFT JOIN dim_player ON dim_player.player_id = striker
LEFT JOIN (SELECT player_out AS striker, count(*) AS outs FROM raw_ball_by_ball GROUP BY player_out) USING (striker)
WHERE striker <> -1
GROUP BY striker, player_name, outs
