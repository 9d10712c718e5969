-- uses: dim_match
SELECT team_a, team_b, count(*) AS played, count(*) FILTER (match_winner = team_a) AS a_wins,
    count(*) FILTER (match_winner = team_b) AS b_wins, played - a_wins - b_wins AS undecided
FROM (SELECT match_winner, unnest([team1, team2]) AS team_a, unnest([team2, team1]) AS team_b FROM dim_match)
WHERE team_a < team_b
GROUP BY team_a, team_b
