-- uses: clean_player_match
SELECT *
FROM clean_player_match
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY player_match_sk DESC) = 1
