-- uses: dim_player
WITH figures AS (
    SELECT bowler AS player_id, match_id, grouping(match_id) = 1 AS is_career, count(DISTINCT match_id) AS matches,
        count(ball_id) AS balls, coalesce(sum(bowler_wicket), 0)::BIGINT AS wickets,
        coalesce(sum(runs_scored::BIGINT + wides + noballs), 0)::BIGINT AS conceded
    FROM raw_ball_by_ball
    WHERE bowler <> -1
    GROUP BY GROUPING SETS ((bowler), (bowler, match_id))
), best AS (
    SELECT player_id, wickets AS best_wickets, conceded AS best_conceded
    FROM figures
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY wickets DESC, conceded) = 1
)
SELECT player_id, player_name, matches, balls, wickets, conceded, conceded / (nullif(balls, 0) / 6) AS economy,
    best_wickets, best_conceded
FROM figures LEFT JOIN best USING (player_id) LEFT JOIN dim_player USING (player_id)
WHERE is_career
