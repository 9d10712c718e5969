-- uses: fact_deliveries, winning_corrections, team_texts, date_texts
SELECT *, NULL::BIGINT AS correction_id
FROM fact_deliveries ANTI JOIN winning_corrections USING (match_id, innings_no, over_id, ball_id)
UNION ALL
SELECT match_id, batting.team_id, bowling.team_id, striker, non_striker, bowler, nullif(player_out, -1), season,
    strftime(dates.date, '%Y%m%d')::INT, over_id, ball_id, innings_no, runs_scored, extra_runs, wides, legbyes, byes,
    noballs, bowler_extras, bowler_wicket, trim(out_type, ' '), correction_id
FROM winning_corrections
LEFT JOIN team_texts batting ON batting.text = team_batting
LEFT JOIN team_texts bowling ON bowling.text = team_bowling
LEFT JOIN date_texts dates ON dates.text = match_date
