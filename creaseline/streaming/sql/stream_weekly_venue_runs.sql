-- uses: clean_ball_by_ball, dim_match
SELECT venue_name AS venue, date_trunc('week', ball.match_date)::DATE AS week_start, count(*) AS deliveries,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, coalesce(sum(bowler_wicket), 0)::BIGINT AS wickets
FROM clean_ball_by_ball ball JOIN dim_match USING (match_id)
WHERE venue_name IS NOT NULL AND ball.match_date IS NOT NULL
GROUP BY ALL
