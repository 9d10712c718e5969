-- Each dataset's file name, its headers in order, and those of them that are required.
WITH files (dataset, file_name, headers, required_headers) AS (VALUES
    (
        'teams', 'Team.csv',
        ['Team_SK', 'Team_Id', 'Team_Name'],
        ['Team_SK', 'Team_Id', 'Team_Name']
    ),
    (
        'players', 'Player.csv',
        ['PLAYER_SK', 'Player_Id', 'Player_Name', 'DOB', 'Batting_hand', 'Bowling_skill', 'Country_Name'],
        ['PLAYER_SK', 'Player_Id', 'Player_Name']
    ),
    (
        'matches', 'Match.csv',
        ['Match_SK', 'match_id', 'Team1', 'Team2', 'match_date', 'Season_Year', 'Venue_Name', 'City_Name',
         'Country_Name', 'Toss_Winner', 'match_winner', 'Toss_Name', 'Win_Type', 'Outcome_Type', 'ManOfMach',
         'Win_Margin', 'Country_id'],
        ['Match_SK', 'match_id', 'Team1', 'Team2', 'Season_Year', 'Country_id']
    ),
    (
        'player_match', 'Player_match.csv',
        ['Player_match_SK', 'PlayerMatch_key', 'Match_Id', 'Player_Id', 'Player_Name', 'DOB', 'Batting_hand',
         'Bowling_skill', 'Country_Name', 'Role_Desc', 'Player_team', 'Opposit_Team', 'Season_year',
         'is_manofThematch', 'Age_As_on_match', 'IsPlayers_Team_won', 'Batting_Status', 'Bowling_Status',
         'Player_Captain', 'Opposit_captain', 'Player_keeper', 'Opposit_keeper'],
        ['Player_match_SK', 'PlayerMatch_key', 'Match_Id', 'Player_Id']
    ),
    (
        'ball_by_ball', 'Ball_By_Ball.csv',
        ['MatcH_id', 'Over_id', 'Ball_id', 'Innings_No', 'Team_Batting', 'Team_Bowling',
         'Striker_Batting_Position', 'Extra_Type', 'Runs_Scored', 'Extra_runs', 'Wides', 'Legbyes', 'Byes',
         'Noballs', 'Penalty', 'Bowler_Extras', 'Out_type', 'Caught', 'Bowled', 'Run_out', 'LBW',
         'Retired_hurt', 'Stumped', 'caught_and_bowled', 'hit_wicket', 'ObstructingFeild', 'Bowler_Wicket',
         'Match_Date', 'Season', 'Striker', 'Non_Striker', 'Bowler', 'Player_Out', 'Fielders',
         'Striker_match_SK', 'StrikerSK', 'NonStriker_match_SK', 'NONStriker_SK', 'Fielder_match_SK',
         'Fielder_SK', 'Bowler_match_SK', 'BOWLER_SK', 'PlayerOut_match_SK', 'BattingTeam_SK',
         'BowlingTeam_SK', 'Keeper_Catch', 'Player_out_sk', 'MatchDateSK'],
        ['MatcH_id', 'Over_id', 'Ball_id', 'Innings_No', 'Runs_Scored', 'Extra_runs', 'Wides', 'Legbyes',
         'Byes', 'Noballs', 'Penalty', 'Bowler_Extras', 'Caught', 'Bowled', 'Run_out', 'LBW', 'Retired_hurt',
         'Stumped', 'caught_and_bowled', 'hit_wicket', 'ObstructingFeild', 'Bowler_Wicket', 'Season',
         'Keeper_Catch']
    )
), listed AS (
    SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1)::INT AS position FROM files
), types (dataset, column_name, column_type) AS (
    SELECT 'teams', column_name, column_type FROM (DESCRIBE raw_teams)
    UNION ALL SELECT 'players', column_name, column_type FROM (DESCRIBE raw_players)
    UNION ALL SELECT 'matches', column_name, column_type FROM (DESCRIBE raw_matches)
    UNION ALL SELECT 'player_match', column_name, column_type FROM (DESCRIBE raw_player_match)
    UNION ALL SELECT 'ball_by_ball', column_name, column_type FROM (DESCRIBE raw_ball_by_ball)
)
SELECT listed.dataset, file_name, position, header, column_name, column_type,
    list_contains(required_headers, header) AS required, column_type = 'VARCHAR' AS is_text,
    CASE
        WHEN column_name = 'playermatch_key' THEN 'float'
        WHEN column_name IN ('dob', 'match_date') THEN 'date'
        WHEN is_text AND column_name NOT IN ('team_batting', 'team_bowling') THEN 'string'
        ELSE 'int'
    END AS form,
    column_name IN ('runs_scored', 'extra_runs', 'wides', 'legbyes', 'byes', 'noballs', 'penalty') AS non_negative
FROM listed JOIN types ON types.dataset = listed.dataset AND column_name = lower(header)
