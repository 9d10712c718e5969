-- uses: clean_matches
SELECT match_id, team1, team2, match_date, season_year, venue_name, city_name, toss_winner, match_winner, toss_name,
    win_type, win_margin, outcome_type, manofmach
FROM clean_matches
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_sk DESC) = 1
