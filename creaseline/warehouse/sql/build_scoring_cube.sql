-- uses: fact_deliveries, dim_match
SELECT grouping(season, batting_team_id, venue, is_powerplay)::INT AS level,
    season, batting_team_id, venue, is_powerplay,
    count(DISTINCT match_id) AS matches, count(*) AS deliveries, coalesce(sum(runs_scored), 0)::BIGINT AS runs,
    coalesce(sum(extra_runs), 0)::BIGINT AS extras, coalesce(sum(bowler_wicket), 0)::BIGINT AS wickets,
    count(*) FILTER (runs_scored = 4) AS fours, count(*) FILTER (runs_scored = 6) AS sixes
FROM (
    SELECT *, venue_name AS venue, coalesce(over_id <= 6, false) AS is_powerplay
    FROM fact_deliveries LEFT JOIN dim_match USING (match_id)
)
GROUP BY CUBE (season, batting_team_id, venue, is_powerplay)
HAVING count(*) > 0
