-- uses: team_sheets, dim_match
SELECT sheets.match_id, player_team AS team, count(*) AS players,
    count(*) FILTER (lower(role_desc) IN ('captain', 'captainkeeper')) AS captains,
    count(*) FILTER (lower(role_desc) IN ('keeper', 'captainkeeper')) AS keepers,
    CASE
        WHEN count(dim_match.match_id) = 0 THEN 'unknown_match'
        WHEN bool_or(player_team = team1 OR player_team = team2) IS NOT TRUE THEN 'not_playing'
        WHEN players <> 11 OR captains <> 1 OR keepers <> 1 THEN 'wrong_counts'
    END AS issue
FROM team_sheets sheets LEFT JOIN dim_match ON sheets.match_id = dim_match.match_id
GROUP BY sheets.match_id, player_team
HAVING issue IS NOT NULL
UNION ALL
SELECT *, 0, 0, 0, 'no_sheet'
FROM (
    SELECT match_id, unnest([team1, team2]) AS team FROM dim_match SEMI JOIN raw_ball_by_ball USING (match_id)
    EXCEPT SELECT match_id, player_team FROM team_sheets
)
WHERE team IS NOT NULL
