SELECT season, count(*) AS deliveries, count(DISTINCT match_id) AS matches,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, coalesce(season = max(season) OVER (), false) AS is_new
FROM raw_ball_by_ball
GROUP BY season
