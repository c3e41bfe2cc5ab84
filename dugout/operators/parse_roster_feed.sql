-- One row per rostered player per team and season from landed rosters.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH elements AS (
    SELECT season, team_id, fetched_at, response_id, unnest(r) AS e, unnest(generate_series(1, len(r))) AS pos
    FROM (SELECT season, team_id, fetched_at, response_id,
                 CASE WHEN json_valid(body) THEN TRY_CAST(body->'roster' AS JSON[]) END AS r
          FROM roster_feed)
)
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
