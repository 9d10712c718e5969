-- uses: fact_deliveries, merge_ball_corrections
SELECT stage, season, count(*) AS deliveries, count(correction_id) AS corrected,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, coalesce(sum(bowler_wicket), 0)::BIGINT AS wickets
FROM (
    SELECT unnest(['merge', 'reload']) AS stage, * FROM merge_ball_corrections
    UNION ALL SELECT 'stream', *, NULL FROM fact_deliveries
    UNION ALL SELECT 'build', *, NULL FROM fact_deliveries
    WHERE season IS NULL OR season < (SELECT max(season) FROM raw_ball_by_ball)
)
GROUP BY stage, season
