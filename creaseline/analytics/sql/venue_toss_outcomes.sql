-- uses: dim_match
SELECT venue_name AS venue, lower(toss_name) AS decision, count(*) AS matches,
    count(*) FILTER (toss_winner = match_winner) AS toss_winner_wins, toss_winner_wins / matches * 100 AS win_pct
FROM dim_match
WHERE venue_name IS NOT NULL AND toss_name IS NOT NULL AND toss_winner IS NOT NULL AND match_winner IS NOT NULL
GROUP BY venue, decision
