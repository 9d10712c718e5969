WITH balls AS (SELECT DISTINCT match_id, innings_no, over_id, ball_id FROM raw_ball_by_ball WHERE ball_id > 0)
SELECT match_id, innings_no, over_id,
    coalesce(max(other.ball_id) FILTER (other.ball_id < ball.ball_id), 0) + 1 AS first_missing,
    ball.ball_id - 1 AS last_missing
FROM balls ball JOIN balls other USING (match_id, innings_no, over_id)
GROUP BY match_id, innings_no, over_id, ball.ball_id
HAVING first_missing <= last_missing
