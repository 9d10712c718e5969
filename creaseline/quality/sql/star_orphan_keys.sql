-- uses: fact_deliveries, dim_team, dim_player, dim_match, dim_date
WITH links (key_column, dimension) AS (VALUES
    ('match_id', 'dim_match'), ('batting_team_id', 'dim_team'), ('bowling_team_id', 'dim_team'),
    ('striker_id', 'dim_player'), ('non_striker_id', 'dim_player'), ('bowler_id', 'dim_player'),
    ('player_out_id', 'dim_player'), ('date_key', 'dim_date')
), known AS (
    SELECT 'dim_match' AS dimension, match_id AS id FROM dim_match
    UNION ALL SELECT 'dim_team', team_id FROM dim_team
    UNION ALL SELECT 'dim_player', player_id FROM dim_player
    UNION ALL SELECT 'dim_date', date_key FROM dim_date
), used AS (
    SELECT key_column, value, true AS is_row
    FROM fact_deliveries UNPIVOT INCLUDE NULLS (value FOR key_column IN (
        match_id, batting_team_id, bowling_team_id, striker_id, non_striker_id, bowler_id, player_out_id, date_key
    ))
)
SELECT key_column, links.dimension, count(is_row) - count(value) AS null_rows, count(id) AS matched_rows,
    count(value) - count(id) AS orphan_rows, count(DISTINCT value) FILTER (id IS NULL) AS orphan_values
FROM links LEFT JOIN used USING (key_column) LEFT JOIN known ON known.dimension = links.dimension AND id = value
GROUP BY ALL
