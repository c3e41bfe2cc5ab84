-- Raw rows per season.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT SEASON AS season, count(*) AS row_count FROM roster_loads GROUP BY SEASON ORDER BY season NULLS LAST
