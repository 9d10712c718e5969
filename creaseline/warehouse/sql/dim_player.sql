-- uses: clean_players
SELECT * EXCLUDE (player_sk)
FROM clean_players
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY player_sk DESC) = 1
