-- uses: gold_columns
SELECT table_name, row_count, column_count, sum(n_missing)::BIGINT AS null_cells FROM gold_columns GROUP BY ALL
