-- Each team's first and last season.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT TEAM_ID AS team_id, min(SEASON) AS first_season_in_data, max(SEASON) AS last_season_in_data
FROM roster_loads WHERE TEAM_ID IS NOT NULL GROUP BY TEAM_ID
