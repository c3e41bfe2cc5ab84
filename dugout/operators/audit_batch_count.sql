-- Stored rows of the team 500, season 2024 batch.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT count(*) AS row_count FROM roster_loads WHERE TEAM_ID = 500 AND SEASON = 2024
