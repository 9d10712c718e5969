-- uses: innings_totals, dim_match, dim_team
WITH counted AS (
    SELECT *, CASE WHEN wickets >= 10 THEN 120 ELSE legal_balls END AS balls
    FROM innings_totals
    ANTI JOIN (FROM dim_match WHERE lower(outcome_type) IN ('no result', 'abandoned')) USING (match_id)
    WHERE innings_no IN (1, 2) AND season IS NOT NULL
), sides (season, team_id, scored, faced, conceded, bowled) AS (
    SELECT season, batting_team_id, runs, balls, 0, 0 FROM counted
    UNION ALL SELECT season, bowling_team_id, 0, 0, runs, balls FROM counted
), totals AS (
    SELECT season, team_id, sum(scored)::BIGINT AS runs_for, sum(faced)::BIGINT AS balls_for,
        sum(conceded)::BIGINT AS runs_against, sum(bowled)::BIGINT AS balls_against
    FROM sides
    WHERE team_id IS NOT NULL
    GROUP BY ALL
)
SELECT season, team_id, team_name, runs_for, balls_for, runs_against, balls_against,
    runs_for / (nullif(balls_for, 0) / 6) - runs_against / (nullif(balls_against, 0) / 6) AS net_run_rate
FROM totals LEFT JOIN dim_team USING (team_id)
