-- uses: date_texts
SELECT match_sk, match_id, trim(team1, ' ') AS team1, trim(team2, ' ') AS team2, date AS match_date, season_year,
    trim(venue_name, ' ') AS venue_name, trim(city_name, ' ') AS city_name, trim(country_name, ' ') AS country_name,
    trim(toss_winner, ' ') AS toss_winner, trim(match_winner, ' ') AS match_winner, trim(toss_name, ' ') AS toss_name,
    trim(win_type, ' ') AS win_type, trim(outcome_type, ' ') AS outcome_type, trim(manofmach, ' ') AS manofmach,
    try_cast(regexp_extract(win_margin, '^[\t-\r ]*([+-]?\d+)[\t-\r ]*$', 1) AS INT) AS win_margin, country_id
FROM raw_matches LEFT JOIN date_texts ON text = match_date
