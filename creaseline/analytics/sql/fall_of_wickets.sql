-- uses: each_delivery_once
SELECT match_id, innings_no, count(player_out_id) OVER so_far AS wicket_no, over_id, ball_id, player_out_id,
    sum(coalesce(runs_scored::BIGINT, 0) + coalesce(extra_runs, 0)) OVER so_far::BIGINT AS score
FROM each_delivery_once
WINDOW so_far AS (
    PARTITION BY match_id, innings_no
    ORDER BY over_id, ball_id, player_out_id, runs_scored, extra_runs, wides, noballs, bowler_wicket, bowler_id,
        striker_id
)
QUALIFY player_out_id IS NOT NULL
