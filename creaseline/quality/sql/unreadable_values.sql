-- uses: raw_cells, clean_matches, date_texts, team_texts
SELECT dataset, column_name, trim(value, ' ') AS raw_value, count(*) AS n_rows
FROM raw_cells
WHERE NOT regexp_full_match(value, '[\t-\r\x85\pZ]*(N/A|NA|null|NULL)?[\t-\r\x85\pZ]*') AND CASE
    WHEN column_name IN ('dob', 'match_date') THEN value NOT IN (SELECT text FROM date_texts WHERE date IS NOT NULL)
    WHEN column_name = 'win_margin' THEN row_key IN (SELECT match_sk FROM clean_matches WHERE win_margin IS NULL)
    WHEN column_name IN ('team_batting', 'team_bowling')
        THEN value NOT IN (SELECT text FROM team_texts WHERE team_id IS NOT NULL)
END
GROUP BY ALL
