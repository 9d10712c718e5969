-- uses: clean_player_match
SELECT match_id, player_id, count(*) AS deliveries,
    EXISTS (SELECT 1 FROM clean_player_match sheet WHERE sheet.match_id = named.match_id) AS sheet_exists
FROM (SELECT match_id, unnest(list_distinct([striker, non_striker, bowler])) AS player_id FROM raw_ball_by_ball) named
ANTI JOIN raw_player_match USING (match_id, player_id)
WHERE match_id IS NOT NULL AND player_id <> -1
GROUP BY match_id, player_id
