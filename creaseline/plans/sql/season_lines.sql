-- uses: toss_win_correlation, runs_per_season, powerplay_run_share
SELECT 'toss_win_correlation' AS chart, season, toss_winner_won_pct AS value FROM toss_win_correlation
UNION ALL SELECT 'runs_per_season', season, total_runs FROM runs_per_season
UNION ALL SELECT 'powerplay_run_share', season, powerplay_pct FROM powerplay_run_share
