SELECT season, coalesce(sum(runs_scored) FILTER (over_id <= 6), 0) / nullif(sum(runs_scored), 0) * 100 AS powerplay_pct
FROM raw_ball_by_ball
WHERE season IS NOT NULL
GROUP BY season
