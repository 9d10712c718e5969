-- uses: raw_errors
SELECT dataset, dense_rank() OVER (PARTITION BY dataset ORDER BY row_no)::INT AS example_no, field, row_key, error_type,
    greatest(count(DISTINCT row_no) OVER (PARTITION BY dataset) - 5, 0) AS remaining
FROM raw_errors
QUALIFY example_no <= 5
