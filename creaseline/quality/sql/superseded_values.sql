-- uses: raw_cells
WITH records (dataset, row_key, business_key) AS (
    SELECT 'teams', team_sk, team_id FROM raw_teams
    UNION ALL SELECT 'players', player_sk, player_id FROM raw_players
    UNION ALL SELECT 'matches', match_sk, match_id FROM raw_matches
)
SELECT dataset, business_key, row_key AS record_number, column_name AS field, value AS old_value,
    first_value(value) OVER (PARTITION BY dataset, business_key, column_name ORDER BY row_key DESC) AS current_value
FROM raw_cells JOIN records USING (dataset, row_key)
WHERE business_key IS NOT NULL AND column_name NOT IN ('team_sk', 'player_sk', 'match_sk')
QUALIFY old_value IS DISTINCT FROM current_value
