-- uses: raw_errors, numbered_deliveries
SELECT season, field, error_type, count(*) AS errors
FROM raw_errors JOIN numbered_deliveries USING (row_no)
WHERE dataset = 'ball_by_ball'
GROUP BY ALL
