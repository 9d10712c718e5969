-- uses: merge_ball_corrections
SELECT season, striker_id,
    count(*) FILTER (NOT is_new) AS old_deliveries,
    coalesce(sum(runs_scored) FILTER (NOT is_new), 0)::BIGINT AS old_runs,
    count(*) FILTER (is_new) AS new_deliveries, coalesce(sum(runs_scored) FILTER (is_new), 0)::BIGINT AS new_runs
FROM (
    SELECT season, striker AS striker_id, runs_scored, false AS is_new FROM raw_ball_by_ball
    UNION ALL SELECT season, striker_id, runs_scored, true FROM merge_ball_corrections
)
WHERE season IS NOT NULL AND striker_id IS NOT NULL
GROUP BY season, striker_id
HAVING old_deliveries <> new_deliveries OR old_runs <> new_runs
