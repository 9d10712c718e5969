-- uses: dim_match
SELECT season_year AS season, match_winner AS team, count(*) AS wins
FROM dim_match
WHERE match_winner IS NOT NULL AND season_year IS NOT NULL
GROUP BY ALL
