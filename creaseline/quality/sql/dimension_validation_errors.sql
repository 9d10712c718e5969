-- uses: raw_errors
SELECT dataset, row_key, field, error_type, message FROM raw_errors WHERE dataset <> 'ball_by_ball'
