-- uses: raw_cells, raw_errors, raw_row_counts
WITH sampled AS (
    SELECT dataset, row_no
    FROM (SELECT DISTINCT dataset, row_no FROM raw_cells)
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY row_no) <= 1000
), failing AS (
    SELECT dataset, count(*) AS n FROM sampled SEMI JOIN raw_errors USING (dataset, row_no) GROUP BY dataset
)
SELECT dataset, row_count AS total, least(row_count, 1000) AS validated, validated - coalesce(n, 0) AS passed,
    coalesce(n, 0) AS failed, n IS NULL AS is_valid
FROM raw_row_counts LEFT JOIN failing USING (dataset)
