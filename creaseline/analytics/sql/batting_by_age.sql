-- uses: team_sheets
SELECT age_as_on_match AS age, count(DISTINCT striker) AS batters, count(*) AS deliveries,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, count(*) FILTER (player_out = striker) AS dismissals,
    runs / deliveries * 100 AS strike_rate
FROM raw_ball_by_ball ball JOIN team_sheets sheet ON sheet.match_id = ball.match_id AND player_id = striker
WHERE age_as_on_match IS NOT NULL
GROUP BY age
