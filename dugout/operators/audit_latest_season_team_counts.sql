-- Raw rows per team name in season 2024.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT TEAM_NAME AS team_name, count(*) AS player_count FROM roster_loads WHERE SEASON = 2024
GROUP BY TEAM_NAME ORDER BY player_count DESC
