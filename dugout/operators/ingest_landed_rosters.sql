-- Rows a load of all landed responses stores per team-season batch.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH teams AS (
SELECT DISTINCT season, TRY_CAST(t->>'id' AS BIGINT) AS team_id, t->>'name' AS team_name
FROM (
    SELECT season, unnest(CASE WHEN json_valid(body) THEN TRY_CAST(body->'teams' AS JSON[]) END) AS t FROM team_feed
)
WHERE TRY_CAST(t->>'$.sport.id' AS DOUBLE) = 1 AND TRY_CAST(t->>'active' AS BOOLEAN) = true
  AND TRY_CAST(t->>'id' AS BIGINT) IS NOT NULL
),
elements AS (
    SELECT season, team_id, fetched_at, response_id, unnest(r) AS e, unnest(generate_series(1, len(r))) AS pos
    FROM (SELECT season, team_id, fetched_at, response_id,
                 CASE WHEN json_valid(body) THEN TRY_CAST(body->'roster' AS JSON[]) END AS r
          FROM roster_feed)
),
rosters AS (
SELECT season, team_id, player_id, full_name, jersey_number, position_code, position_name, position_type,
    position_abbreviation, status_code
FROM (
    SELECT season, team_id, TRY_CAST(e->>'$.person.id' AS BIGINT) AS player_id, e->>'$.person.fullName' AS full_name,
        e->>'jerseyNumber' AS jersey_number, e->>'$.position.code' AS position_code,
        e->>'$.position.name' AS position_name, e->>'$.position.type' AS position_type,
        e->>'$.position.abbreviation' AS position_abbreviation, e->>'$.status.code' AS status_code,
        row_number() OVER (PARTITION BY season, team_id, TRY_CAST(e->>'$.person.id' AS BIGINT)
                           ORDER BY fetched_at DESC, response_id DESC, pos) AS rn
    FROM elements WHERE TRY_CAST(e->>'$.person.id' AS BIGINT) IS NOT NULL
) WHERE rn = 1
),
plat AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM person_feed
    ) WHERE rn = 1
),
people AS (
    SELECT season, player_id,
        CASE WHEN NOT json_valid(body) THEN 'malformed'
             WHEN (body->'people') IS NULL OR json_type(body->'people') = 'NULL' THEN 'absent'
             WHEN json_array_length(body->'people') = 0 THEN 'empty' ELSE 'found' END AS people_state
    FROM plat
)
SELECT r.season, r.team_id, count(*) AS rows_loaded
FROM rosters r
JOIN people p ON p.season = r.season AND p.player_id = r.player_id AND p.people_state IN ('found', 'absent')
JOIN teams t ON t.season = r.season AND t.team_id = r.team_id
GROUP BY r.season, r.team_id
