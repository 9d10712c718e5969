-- uses: gold_columns
SELECT *, n_missing / row_count * 100 AS missing_pct FROM gold_columns WHERE n_missing > 0
