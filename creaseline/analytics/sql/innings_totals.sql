-- uses: each_delivery_once
WITH labels AS (
    SELECT match_id, innings_no, season, batting_team_id, bowling_team_id
    FROM each_delivery_once
    GROUP BY match_id, innings_no, season, batting_team_id, bowling_team_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY match_id, innings_no
        ORDER BY count(*) DESC, season DESC NULLS LAST, batting_team_id DESC NULLS LAST, bowling_team_id DESC NULLS LAST
    )
)
SELECT labels.*, count(*) AS deliveries,
    count(*) FILTER (coalesce(wides, 0) <= 0 AND coalesce(noballs, 0) <= 0) AS legal_balls,
    (coalesce(sum(runs_scored), 0) + coalesce(sum(extra_runs), 0))::BIGINT AS runs,
    coalesce(sum(extra_runs), 0)::BIGINT AS extras, count(player_out_id) AS wickets
FROM labels JOIN each_delivery_once USING (match_id, innings_no)
GROUP BY ALL
