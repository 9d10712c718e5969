-- uses: dim_match
SELECT match_winner AS team, count(*) AS wins FROM dim_match WHERE match_winner IS NOT NULL GROUP BY ALL
