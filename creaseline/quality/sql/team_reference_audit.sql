-- uses: team_texts, dim_team
SELECT column_name, trim(text, ' ') AS team_text,
    CASE
        WHEN text IS NULL THEN 'absent'
        WHEN number IN (SELECT team_id FROM dim_team) THEN 'id'
        WHEN number IS NOT NULL THEN 'unknown_id'
        WHEN team_id IS NOT NULL THEN 'name'
        ELSE 'unresolved'
    END AS resolution,
    team_id, count(*) AS n_rows
FROM (
    SELECT 'team_batting' AS column_name, team_batting AS text FROM raw_ball_by_ball
    UNION ALL SELECT 'team_bowling', team_bowling FROM raw_ball_by_ball
) LEFT JOIN team_texts USING (text)
GROUP BY ALL
