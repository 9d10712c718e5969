SELECT match_id, innings_no, count(*) AS deliveries,
    (coalesce(sum(runs_scored), 0) + coalesce(sum(extra_runs), 0))::BIGINT AS runs,
    coalesce(sum(extra_runs), 0)::BIGINT AS extras, count(*) FILTER (player_out <> -1) AS wickets,
    max(over_id) AS last_over
FROM (SELECT DISTINCT * FROM raw_ball_by_ball)
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL
GROUP BY ALL
