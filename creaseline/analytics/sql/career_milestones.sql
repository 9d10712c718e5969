-- uses: clean_ball_by_ball
WITH steps AS (
    SELECT striker AS player_id, match_date, match_id,
        (sum(coalesce(runs_scored, 0)) OVER so_far)::BIGINT AS career_runs, count(*) OVER so_far AS deliveries
    FROM clean_ball_by_ball
    WHERE striker <> -1 AND match_date IS NOT NULL
        AND match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL AND ball_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY striker ORDER BY match_date, match_id, innings_no, over_id, ball_id)
)
SELECT player_id, milestone, match_date, match_id, career_runs, deliveries
FROM (SELECT *, unnest(generate_series(500, career_runs, 500)) AS milestone FROM steps)
QUALIFY row_number() OVER (PARTITION BY player_id, milestone ORDER BY deliveries) = 1
