-- uses: landed_values
SELECT dataset, count(DISTINCT file_id) AS files, count(DISTINCT (file_id, row_index)) AS row_count,
    count(*) - count(value) AS null_cells, max(arrived_at) AT TIME ZONE 'UTC' AS last_arrival
FROM landed_values
GROUP BY dataset
