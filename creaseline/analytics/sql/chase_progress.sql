WITH overs AS (
    SELECT match_id, innings_no, over_id,
        (coalesce(sum(runs_scored), 0) + coalesce(sum(extra_runs), 0))::BIGINT AS runs,
        count(*) FILTER (player_out <> -1) AS fallen
    FROM raw_ball_by_ball
    WHERE match_id IS NOT NULL
    GROUP BY ALL
), chases AS (
    SELECT match_id, over_id, runs AS over_runs, (sum(runs) OVER so_far)::BIGINT AS score,
        (sum(fallen) OVER so_far)::BIGINT AS wickets
    FROM overs
    WHERE innings_no = 2 AND over_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY match_id ORDER BY over_id)
)
SELECT *, target - score AS runs_needed,
    CASE WHEN runs_needed > 0 AND over_id < 20 THEN runs_needed / (20 - over_id::BIGINT) END AS required_rate
FROM chases
LEFT JOIN (SELECT match_id, (1 + sum(runs))::BIGINT AS target FROM overs WHERE innings_no = 1 GROUP BY ALL)
    USING (match_id)
