-- uses: team_sheets, dim_match
WITH played AS (
    SELECT player_id, player_team AS team, match_date,
        row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id) AS overall,
        row_number() OVER (PARTITION BY player_id, player_team ORDER BY match_date, match_id) AS for_team
    FROM team_sheets JOIN dim_match USING (match_id)
    WHERE player_team IS NOT NULL AND match_date IS NOT NULL
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY min(overall)) AS spell_no, team,
    min(match_date) AS first_date, max(match_date) AS last_date, count(*) AS matches,
    spell_no = count(*) OVER (PARTITION BY player_id) AS is_current
FROM played
GROUP BY player_id, team, overall - for_team
