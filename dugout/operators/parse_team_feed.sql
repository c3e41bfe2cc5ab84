-- Active top-level teams per season from landed team listings.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT DISTINCT season, TRY_CAST(t->>'id' AS BIGINT) AS team_id, t->>'name' AS team_name
FROM (
    SELECT season, unnest(CASE WHEN json_valid(body) THEN TRY_CAST(body->'teams' AS JSON[]) END) AS t FROM team_feed
)
WHERE TRY_CAST(t->>'$.sport.id' AS DOUBLE) = 1 AND TRY_CAST(t->>'active' AS BOOLEAN) = true
  AND TRY_CAST(t->>'id' AS BIGINT) IS NOT NULL
