-- uses: raw_errors, raw_row_counts
SELECT dataset, row_count AS total, row_count AS validated, row_count - count(DISTINCT row_no) AS passed,
    count(DISTINCT row_no) AS failed, failed = 0 AS is_valid
FROM raw_row_counts LEFT JOIN raw_errors USING (dataset)
GROUP BY dataset, row_count
