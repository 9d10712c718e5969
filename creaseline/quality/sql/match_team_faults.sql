-- uses: dim_match, dim_team
WITH names AS (
    SELECT match_id, team1, team2, unnest(['team1', 'team2', 'toss_winner', 'match_winner']) AS field,
        unnest([team1, team2, toss_winner, match_winner]) AS team
    FROM dim_match
), checked AS (
    SELECT match_id, field, team, CASE
        WHEN team <> team1 AND team <> team2 THEN 'not_playing'
        WHEN field = 'team2' AND team1 = team2 THEN 'plays_itself'
        WHEN NOT EXISTS (SELECT 1 FROM dim_team WHERE team_name = team) THEN 'unknown_team'
    END AS issue
    FROM names
    WHERE NOT regexp_full_match(team, '[\t-\r\x85\pZ]*(N/A|NA|null|NULL)?[\t-\r\x85\pZ]*')
)
SELECT * FROM checked WHERE issue IS NOT NULL
