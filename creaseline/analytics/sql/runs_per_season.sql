SELECT season, coalesce(sum(runs_scored), 0)::BIGINT AS total_runs
FROM raw_ball_by_ball
WHERE season IS NOT NULL
GROUP BY ALL
