-- Rows per season and team of the raw roster table.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT SEASON AS season, TEAM_ID AS team_id, count(*) AS row_count FROM roster_loads
WHERE SEASON IS NOT NULL AND TEAM_ID IS NOT NULL GROUP BY SEASON, TEAM_ID
