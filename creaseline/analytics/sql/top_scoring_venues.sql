-- uses: dim_match
SELECT venue_name AS venue, coalesce(sum(runs_scored), 0)::BIGINT AS total_runs
FROM raw_ball_by_ball JOIN dim_match USING (match_id)
WHERE venue_name IS NOT NULL
GROUP BY venue
ORDER BY total_runs DESC, venue
LIMIT 10
