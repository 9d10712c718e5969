SELECT 'teams' AS dataset, count(*) AS row_count FROM raw_teams
UNION ALL SELECT 'players', count(*) FROM raw_players
UNION ALL SELECT 'matches', count(*) FROM raw_matches
UNION ALL SELECT 'player_match', count(*) FROM raw_player_match
UNION ALL SELECT 'ball_by_ball', count(*) FROM raw_ball_by_ball
