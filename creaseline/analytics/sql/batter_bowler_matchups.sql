SELECT striker AS striker_id, bowler AS bowler_id, count(DISTINCT match_id) AS matches, count(ball_id) AS balls,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, coalesce(sum(bowler_wicket), 0)::BIGINT AS wickets,
    runs / nullif(balls, 0) * 100 AS strike_rate
FROM raw_ball_by_ball
WHERE striker <> -1 AND bowler <> -1
GROUP BY striker, bowler
