-- uses: clean_teams
-- Every team text of the deliveries and their corrections, with the id that it stands for.
SELECT text, number,
    coalesce(number, (SELECT min(team_id) FROM clean_teams WHERE team_name = trim(text, ' '))) AS team_id
FROM (
    SELECT text, try_cast(regexp_extract(text, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS BIGINT) AS number
    FROM (
        SELECT unnest([team_batting, team_bowling]) AS text FROM raw_ball_by_ball
        UNION SELECT unnest([team_batting, team_bowling]) FROM ball_corrections
    )
)
