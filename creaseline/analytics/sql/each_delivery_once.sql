-- uses: fact_deliveries
SELECT * FROM fact_deliveries
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY match_id, innings_no, over_id, ball_id, if(
        over_id IS NULL OR ball_id IS NULL,
        [player_out_id, runs_scored, extra_runs, wides, noballs, bowler_wicket, bowler_id, striker_id], NULL
    )
    ORDER BY player_out_id DESC, runs_scored DESC, extra_runs DESC, wides DESC, noballs DESC, bowler_wicket DESC,
        bowler_id DESC, striker_id DESC, season DESC, batting_team_id DESC, bowling_team_id DESC
)
