-- Rows of each input table.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT 'roster_loads' AS table_name, count(*) AS row_count FROM roster_loads
UNION ALL SELECT 'team_feed', count(*) FROM team_feed
UNION ALL SELECT 'roster_feed', count(*) FROM roster_feed
UNION ALL SELECT 'person_feed', count(*) FROM person_feed
UNION ALL SELECT 'hitting_feed', count(*) FROM hitting_feed
UNION ALL SELECT 'pitching_feed', count(*) FROM pitching_feed
UNION ALL SELECT 'fielding_feed', count(*) FROM fielding_feed
