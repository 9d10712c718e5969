-- uses: dim_player
SELECT lower(batter.batting_hand) AS batting_hand, lower(opponent.bowling_skill) AS bowling_skill,
    count(*) AS deliveries,
    coalesce(sum(runs_scored), 0)::BIGINT AS runs, coalesce(sum(bowler_wicket), 0)::BIGINT AS wickets,
    runs / deliveries * 100 AS strike_rate
FROM raw_ball_by_ball
LEFT JOIN dim_player batter ON batter.player_id = striker
LEFT JOIN dim_player opponent ON opponent.player_id = bowler
GROUP BY 1, 2
