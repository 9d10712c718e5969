SELECT team_sk, team_id, trim(team_name, ' ') AS team_name
FROM raw_teams
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY team_sk DESC) = 1
