-- uses: dim_player
-- The ten best of each of the five player leaderboards, ranked from 1.
WITH batters AS (
    SELECT striker AS player_id, coalesce(sum(runs_scored), 0) AS runs, count(ball_id) AS balls,
        count(*) FILTER (runs_scored IN (4, 6)) AS boundaries
    FROM raw_ball_by_ball GROUP BY ALL
), bowlers AS (
    SELECT bowler AS player_id, coalesce(sum(bowler_wicket), 0) AS wickets, count(ball_id) AS balls,
        coalesce(sum(runs_scored::BIGINT + wides + noballs), 0) AS conceded
    FROM raw_ball_by_ball GROUP BY ALL
), boards AS (
    SELECT 'top_run_scorers' AS chart, player_id, runs::DOUBLE AS value FROM batters
    UNION ALL SELECT 'top_strike_rates', player_id, runs / balls * 100 FROM batters WHERE balls >= 500
    UNION ALL SELECT 'boundary_counts', player_id, boundaries FROM batters
    UNION ALL SELECT 'top_wicket_takers', player_id, wickets FROM bowlers
    UNION ALL SELECT 'best_economy_rates', player_id, conceded / (balls / 6) FROM bowlers WHERE balls >= 500
)
SELECT chart, player_name AS label, value,
    row_number() OVER (PARTITION BY chart ORDER BY if(chart = 'best_economy_rates', value, -value), player_id) AS rank
FROM boards JOIN dim_player USING (player_id)
QUALIFY rank <= 10
