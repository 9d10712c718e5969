SELECT row_number() OVER (ORDER BY raw) AS row_no, * FROM raw_ball_by_ball raw
