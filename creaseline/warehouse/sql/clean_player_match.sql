-- uses: date_texts
SELECT player_match_sk, playermatch_key, match_id, player_id, trim(player_name, ' ') AS player_name, date AS dob,
    trim(batting_hand, ' ') AS batting_hand, trim(bowling_skill, ' ') AS bowling_skill,
    trim(country_name, ' ') AS country_name, trim(role_desc, ' ') AS role_desc, trim(player_team, ' ') AS player_team,
    trim(opposit_team, ' ') AS opposit_team, season_year, is_manofthematch, age_as_on_match, isplayers_team_won,
    trim(player_captain, ' ') AS player_captain, trim(opposit_captain, ' ') AS opposit_captain,
    trim(player_keeper, ' ') AS player_keeper, trim(opposit_keeper, ' ') AS opposit_keeper
FROM raw_player_match LEFT JOIN date_texts ON text = dob
WHERE player_id <> -1
