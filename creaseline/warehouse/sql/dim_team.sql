-- uses: clean_teams
SELECT team_id, team_name FROM clean_teams
