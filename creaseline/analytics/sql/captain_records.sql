-- uses: team_sheets
SELECT player_id, count(*) AS matches, count(*) FILTER (isplayers_team_won = 1) AS wins,
    count(*) FILTER (is_manofthematch = 1) AS awards, wins / matches * 100 AS win_pct
FROM team_sheets
WHERE lower(role_desc) IN ('captain', 'captainkeeper')
GROUP BY player_id
