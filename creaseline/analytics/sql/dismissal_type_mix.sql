SELECT trim(out_type, ' ') AS dismissal_type, count(*) AS count
FROM raw_ball_by_ball
WHERE lower(trim(out_type, ' ')) <> 'not applicable'
GROUP BY ALL
