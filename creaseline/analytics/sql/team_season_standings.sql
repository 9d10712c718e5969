-- uses: dim_match
WITH records AS (
    SELECT season_year AS season, team, count(*) AS played, count(*) FILTER (match_winner = team) AS won,
        count(*) FILTER (match_winner = opponent) AS lost
    FROM (SELECT *, unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent FROM dim_match)
    WHERE team <> opponent AND season_year IS NOT NULL
    GROUP BY ALL
)
SELECT *, played - won - lost AS undecided, won / played * 100 AS win_pct,
    (SELECT 1 + count(*) FROM records other WHERE other.season = own.season AND other.won > own.won)::INT AS position
FROM records own
