-- uses: clean_matches
SELECT DISTINCT strftime(match_date, '%Y%m%d')::INT AS date_key, match_date AS full_date,
    year(match_date)::INT AS year, month(match_date)::INT AS month, day(match_date)::INT AS day,
    dayname(match_date) AS day_of_week
FROM clean_matches
WHERE match_date IS NOT NULL
