-- uses: numbered_deliveries
-- Every cell of the raw tables as text. Rows are in the order of row_no; row_key is their first column.
SELECT 'teams' AS dataset, *
FROM (SELECT team_sk AS row_no, team_sk AS row_key, COLUMNS(*)::VARCHAR FROM raw_teams)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_key))))
UNION ALL SELECT 'players', *
FROM (SELECT player_sk AS row_no, player_sk AS row_key, COLUMNS(*)::VARCHAR FROM raw_players)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_key))))
UNION ALL SELECT 'matches', *
FROM (SELECT match_sk AS row_no, match_sk AS row_key, COLUMNS(*)::VARCHAR FROM raw_matches)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_key))))
UNION ALL SELECT 'player_match', *
FROM (SELECT player_match_sk AS row_no, player_match_sk AS row_key, COLUMNS(*)::VARCHAR FROM raw_player_match)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_key))))
UNION ALL SELECT 'ball_by_ball', *
FROM (SELECT row_no, match_id AS row_key, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM numbered_deliveries)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, row_key))))
