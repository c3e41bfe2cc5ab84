-- Each player's span of seasons and teams.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT PLAYER_ID AS player_id, min(SEASON) AS career_first_season, max(SEASON) AS career_last_season,
    count(DISTINCT SEASON) AS seasons_played, count(DISTINCT TEAM_ID) AS teams_played_for
FROM roster_loads WHERE PLAYER_ID IS NOT NULL GROUP BY PLAYER_ID
