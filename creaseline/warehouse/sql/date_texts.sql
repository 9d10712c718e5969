-- Every date text of the exports that is a real M/D/YYYY date, with that date.
SELECT text, try_strptime(trim(text, ' '), '%m/%d/%Y')::DATE AS date
FROM (
    SELECT dob AS text FROM raw_players
    UNION SELECT dob FROM raw_player_match
    UNION SELECT match_date FROM raw_matches
    UNION SELECT match_date FROM raw_ball_by_ball
    UNION SELECT match_date FROM ball_corrections
)
WHERE regexp_full_match(text, ' *\d{1,2}/\d{1,2}/\d{4} *')
