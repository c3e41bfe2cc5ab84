-- Fielding codes that are no roster position code.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT DISTINCT FIELDING_POSITION AS position_code FROM roster_loads
WHERE FIELDING_POSITION IS NOT NULL
  AND FIELDING_POSITION NOT IN (SELECT POSITION_CODE FROM roster_loads WHERE POSITION_CODE IS NOT NULL)
