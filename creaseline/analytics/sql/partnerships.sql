SELECT match_id, innings_no, player_a, player_b, count(*) AS deliveries,
    (coalesce(sum(runs_scored), 0) + coalesce(sum(extra_runs), 0))::BIGINT AS runs,
    coalesce(sum(runs_scored) FILTER (striker = player_a), 0)::BIGINT AS a_runs,
    coalesce(sum(runs_scored) FILTER (striker = player_b), 0)::BIGINT AS b_runs,
    coalesce(bool_or(player_out IN (player_a, player_b)), false) AS broken
FROM (
    SELECT *, least(striker, non_striker) AS player_a, greatest(striker, non_striker) AS player_b FROM raw_ball_by_ball
)
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND striker <> non_striker AND -1 NOT IN (striker, non_striker)
GROUP BY ALL
