-- uses: dim_match
WITH outings AS (
    SELECT striker AS player_id, match_id, dim_match.match_date, coalesce(sum(runs_scored), 0)::BIGINT AS runs,
        count(ball_id) AS balls
    FROM raw_ball_by_ball JOIN dim_match USING (match_id)
    WHERE striker <> -1 AND dim_match.match_date IS NOT NULL
    GROUP BY ALL
)
SELECT player_id, match_id, match_date, row_number() OVER recent AS match_no, runs, balls,
    (sum(runs) OVER recent)::BIGINT AS form_runs, (sum(balls) OVER recent)::BIGINT AS form_balls,
    form_runs / nullif(form_balls, 0) * 100 AS form_strike_rate
FROM outings
WINDOW recent AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS 4 PRECEDING)
