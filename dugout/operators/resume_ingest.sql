-- Team-season batches listed as active, fetched, and not yet stored.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH teams AS (
SELECT DISTINCT season, TRY_CAST(t->>'id' AS BIGINT) AS team_id, t->>'name' AS team_name
FROM (
    SELECT season, unnest(CASE WHEN json_valid(body) THEN TRY_CAST(body->'teams' AS JSON[]) END) AS t FROM team_feed
)
WHERE TRY_CAST(t->>'$.sport.id' AS DOUBLE) = 1 AND TRY_CAST(t->>'active' AS BOOLEAN) = true
  AND TRY_CAST(t->>'id' AS BIGINT) IS NOT NULL
)
SELECT DISTINCT t.season, t.team_id FROM teams t
WHERE EXISTS (SELECT 1 FROM roster_feed r WHERE r.season = t.season AND r.team_id = t.team_id)
  AND NOT EXISTS (SELECT 1 FROM roster_loads l WHERE l.SEASON = t.season AND l.TEAM_ID = t.team_id)
