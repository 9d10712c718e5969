SELECT *
FROM ball_corrections
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL AND ball_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, innings_no, over_id, ball_id ORDER BY received_at DESC, correction_id DESC
) = 1
