SELECT match_id, innings_no, player_id, coalesce(sum(runs_scored) FILTER (role = 'striker'), 0)::BIGINT AS runs,
    count(ball_id) FILTER (role = 'striker') AS balls, count(*) FILTER (role = 'striker' AND runs_scored = 4) AS fours,
    count(*) FILTER (role = 'striker' AND runs_scored = 6) AS sixes, bool_or(role = 'player_out') AS dismissed
FROM raw_ball_by_ball UNPIVOT (player_id FOR role IN (striker, non_striker, player_out))
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND player_id <> -1
GROUP BY ALL
