-- uses: dim_match
SELECT season_year AS season, count(*) FILTER (toss_winner = match_winner) / count(*) * 100 AS toss_winner_won_pct
FROM dim_match
WHERE toss_winner IS NOT NULL AND match_winner IS NOT NULL AND season_year IS NOT NULL
GROUP BY ALL
