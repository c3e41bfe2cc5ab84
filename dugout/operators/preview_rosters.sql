-- The first three raw rows by season, team, player and load time.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT * FROM roster_loads
ORDER BY SEASON ASC NULLS FIRST, TEAM_ID ASC NULLS FIRST, PLAYER_ID ASC NULLS FIRST, LOADED_TIMESTAMP ASC NULLS FIRST
LIMIT 3
