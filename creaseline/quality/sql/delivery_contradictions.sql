-- uses: clean_ball_by_ball, dim_match
WITH balls AS (
    SELECT ball.*, season_year, strftime(ball.match_date, '%Y%m%d')::INT AS own_day,
        strftime(dim_match.match_date, '%Y%m%d')::INT AS match_day,
        caught::BIGINT + bowled + lbw + stumped + caught_and_bowled + hit_wicket AS by_bowler
    FROM clean_ball_by_ball ball LEFT JOIN dim_match USING (match_id)
), figures AS (
    SELECT match_id, innings_no, over_id, ball_id,
        unnest([
            'extra_runs', 'bowler_extras', 'bowler_wicket', 'dismissal_flags',
            'player_out', 'matchdatesk', 'match_date', 'season'
        ]) AS check_name,
        unnest([
            extra_runs, bowler_extras, bowler_wicket, by_bowler + run_out + retired_hurt + obstructingfeild,
            player_out, matchdatesk, own_day, season
        ]) AS stated,
        unnest([
            wides::BIGINT + legbyes + byes + noballs + penalty, wides::BIGINT + noballs, by_bowler,
            (player_out IS NOT NULL)::INT, CASE WHEN player_out = non_striker THEN non_striker ELSE striker END,
            own_day, match_day, season_year
        ]) AS implied
    FROM balls
)
SELECT * FROM figures WHERE stated <> implied
