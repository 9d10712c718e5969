-- uses: date_texts
SELECT player_sk, player_id, trim(player_name, ' ') AS player_name, date AS dob,
    trim(batting_hand, ' ') AS batting_hand, trim(bowling_skill, ' ') AS bowling_skill,
    trim(country_name, ' ') AS country_name
FROM raw_players LEFT JOIN date_texts ON text = dob
