-- Landed responses that cannot be read, with the reason.
-- DuckDB dialect, over the input tables registered as views under their names.
SELECT 'team_feed' AS feed, response_id,
    CASE WHEN NOT json_valid(body) THEN 'malformed'
         WHEN (body->'teams') IS NULL OR json_type(body->'teams') = 'NULL' THEN 'missing_payload' END AS reason
FROM team_feed
WHERE NOT json_valid(body) OR (body->'teams') IS NULL OR json_type(body->'teams') = 'NULL'
UNION ALL
SELECT 'roster_feed' AS feed, response_id,
    CASE WHEN NOT json_valid(body) THEN 'malformed'
         WHEN (body->'roster') IS NULL OR json_type(body->'roster') = 'NULL' THEN 'missing_payload' END AS reason
FROM roster_feed
WHERE NOT json_valid(body) OR (body->'roster') IS NULL OR json_type(body->'roster') = 'NULL'
UNION ALL
SELECT 'person_feed' AS feed, response_id,
    CASE WHEN NOT json_valid(body) THEN 'malformed'
         WHEN (body->'people') IS NULL OR json_type(body->'people') = 'NULL' THEN 'missing_payload' END AS reason
FROM person_feed
WHERE NOT json_valid(body) OR (body->'people') IS NULL OR json_type(body->'people') = 'NULL'
UNION ALL
SELECT 'hitting_feed' AS feed, response_id,
    CASE WHEN NOT json_valid(body) THEN 'malformed'
         WHEN (body->'stats') IS NULL OR json_type(body->'stats') = 'NULL' THEN 'missing_payload' END AS reason
FROM hitting_feed
WHERE NOT json_valid(body) OR (body->'stats') IS NULL OR json_type(body->'stats') = 'NULL'
UNION ALL
SELECT 'pitching_feed' AS feed, response_id,
    CASE WHEN NOT json_valid(body) THEN 'malformed'
         WHEN (body->'stats') IS NULL OR json_type(body->'stats') = 'NULL' THEN 'missing_payload' END AS reason
FROM pitching_feed
WHERE NOT json_valid(body) OR (body->'stats') IS NULL OR json_type(body->'stats') = 'NULL'
UNION ALL
SELECT 'fielding_feed' AS feed, response_id,
    CASE WHEN NOT json_valid(body) THEN 'malformed'
         WHEN (body->'stats') IS NULL OR json_type(body->'stats') = 'NULL' THEN 'missing_payload' END AS reason
FROM fielding_feed
WHERE NOT json_valid(body) OR (body->'stats') IS NULL OR json_type(body->'stats') = 'NULL'
