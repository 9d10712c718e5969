-- uses: each_delivery_once
WITH overs AS (
    SELECT match_id, innings_no, bowler_id AS player_id, over_id,
        count(*) FILTER (coalesce(wides, 0) <= 0 AND coalesce(noballs, 0) <= 0) AS legal,
        coalesce(sum(runs_scored), 0) + coalesce(sum(wides), 0) + coalesce(sum(noballs), 0) AS runs,
        coalesce(sum(bowler_wicket), 0) AS taken
    FROM each_delivery_once
    WHERE bowler_id <> -1
    GROUP BY ALL
), figures AS (
    SELECT match_id, innings_no, player_id, sum(legal)::BIGINT AS legal_balls, sum(runs)::BIGINT AS conceded,
        sum(taken)::BIGINT AS wickets, count(over_id) FILTER (legal >= 6 AND runs = 0) AS maidens
    FROM overs
    GROUP BY ALL
)
SELECT *, conceded / (nullif(legal_balls, 0) / 6) AS economy FROM figures
