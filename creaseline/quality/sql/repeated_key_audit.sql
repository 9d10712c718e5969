-- uses: raw_row_counts
WITH keyed AS (
    SELECT 'teams' AS dataset, count(*) AS n, count(DISTINCT t) AS versions
    FROM (SELECT * EXCLUDE (team_sk) FROM raw_teams) t WHERE team_id IS NOT NULL GROUP BY team_id
    UNION ALL SELECT 'players', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (player_sk) FROM raw_players) t WHERE player_id IS NOT NULL GROUP BY player_id
    UNION ALL SELECT 'matches', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (match_sk) FROM raw_matches) t WHERE match_id IS NOT NULL GROUP BY match_id
    UNION ALL SELECT 'player_match', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (player_match_sk) FROM raw_player_match) t
    WHERE match_id IS NOT NULL AND player_id IS NOT NULL GROUP BY match_id, player_id
    UNION ALL SELECT 'ball_by_ball', count(*), count(DISTINCT t)
    FROM raw_ball_by_ball t
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL AND ball_id IS NOT NULL
    GROUP BY match_id, innings_no, over_id, ball_id
)
SELECT dataset, row_count AS total_rows, (row_count - coalesce(sum(n), 0))::BIGINT AS null_key_rows,
    count(n) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM raw_row_counts LEFT JOIN keyed USING (dataset)
GROUP BY dataset, row_count
