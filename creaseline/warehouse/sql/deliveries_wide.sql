-- uses: fact_deliveries, dim_team, dim_player, dim_match, dim_date
SELECT match_id, innings_no, over_id, ball_id, season, date_key, runs_scored, extra_runs, out_type,
    batting.team_name AS batting_team, bowling.team_name AS bowling_team, striker.player_name AS striker_name,
    bowler.player_name AS bowler_name, venue_name, match_winner, day_of_week
FROM fact_deliveries
LEFT JOIN dim_team batting ON batting.team_id = batting_team_id
LEFT JOIN dim_team bowling ON bowling.team_id = bowling_team_id
LEFT JOIN dim_player striker ON striker.player_id = striker_id
LEFT JOIN dim_player bowler ON bowler.player_id = bowler_id
LEFT JOIN dim_match USING (match_id)
LEFT JOIN dim_date USING (date_key)
