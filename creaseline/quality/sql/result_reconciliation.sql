-- uses: dim_match
WITH totals AS (
    SELECT match_id, innings_no, sum(coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs
    FROM raw_ball_by_ball
    GROUP BY ALL
)
SELECT m.match_id, win_margin AS recorded_margin, a.runs AS first_total, b.runs AS second_total,
    a.runs - b.runs AS computed_margin
FROM dim_match m
LEFT JOIN totals a ON a.match_id = m.match_id AND a.innings_no = 1
LEFT JOIN totals b ON b.match_id = m.match_id AND b.innings_no = 2
WHERE m.match_id IS NOT NULL AND lower(win_type) = 'runs' AND coalesce(win_margin <> a.runs - b.runs, true)
