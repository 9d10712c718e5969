-- uses: dim_team, dim_player, dim_match, dim_date, fact_deliveries
-- Every column of the star with its number of nulls.
WITH counted AS (
    SELECT 'dim_team' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_team
    UNION ALL BY NAME SELECT 'dim_player' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_player
    UNION ALL BY NAME SELECT 'dim_match' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_match
    UNION ALL BY NAME SELECT 'dim_date' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME SELECT 'fact_deliveries' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fact_deliveries
)
SELECT table_name, column_name, row_count, (count(*) OVER (PARTITION BY table_name))::INT AS column_count,
    row_count - filled AS n_missing
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
