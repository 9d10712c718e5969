-- uses: clean_ball_by_ball
SELECT match_id, team_batting AS batting_team_id, team_bowling AS bowling_team_id, striker AS striker_id,
    non_striker AS non_striker_id, bowler AS bowler_id, player_out AS player_out_id, season,
    strftime(match_date, '%Y%m%d')::INT AS date_key, over_id, ball_id, innings_no, runs_scored, extra_runs, wides,
    legbyes, byes, noballs, bowler_extras, bowler_wicket, out_type
FROM clean_ball_by_ball
