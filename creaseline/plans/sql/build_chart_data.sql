-- uses: ranked_players, wins_per_team, top_scoring_venues, season_lines, dismissal_type_mix
WITH bars AS (
    SELECT * FROM ranked_players
    UNION ALL SELECT 'team_wins', team, wins, row_number() OVER (ORDER BY wins DESC, team) FROM wins_per_team
    UNION ALL SELECT 'top_scoring_venues', venue, total_runs, row_number() OVER (ORDER BY total_runs DESC, venue)
    FROM top_scoring_venues
)
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY rank DESC)::INT AS position, 'bar' AS kind, label, value,
    NULL::DOUBLE AS share_pct
FROM bars
UNION ALL
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY season)::INT, 'line', season::VARCHAR, value, NULL
FROM season_lines
UNION ALL
SELECT 'dismissal_type_mix', row_number() OVER (ORDER BY count DESC, dismissal_type)::INT, 'pie', dismissal_type, count,
    count / sum(count) OVER () * 100
FROM dismissal_type_mix
