-- uses: raw_errors, numbered_deliveries
SELECT match_id, innings_no, over_id, ball_id, field, error_type, bad_value, message
FROM raw_errors JOIN numbered_deliveries USING (row_no)
WHERE dataset = 'ball_by_ball'
