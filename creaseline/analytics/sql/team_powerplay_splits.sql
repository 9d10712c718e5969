-- uses: fact_deliveries, dim_team
SELECT season, batting_team_id AS team_id, team_name, count(*) FILTER (over_id <= 6) AS powerplay_deliveries,
    coalesce(sum(runs_scored) FILTER (over_id <= 6), 0)::BIGINT AS powerplay_runs,
    count(*) - powerplay_deliveries AS other_deliveries,
    coalesce(sum(runs_scored), 0)::BIGINT - powerplay_runs AS other_runs,
    powerplay_runs / nullif(powerplay_runs + other_runs, 0) * 100 AS powerplay_pct
FROM fact_deliveries LEFT JOIN dim_team ON dim_team.team_id = batting_team_id
WHERE season IS NOT NULL AND batting_team_id IS NOT NULL
GROUP BY season, batting_team_id, team_name
