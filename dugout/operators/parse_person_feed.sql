-- One biography per player and season from the latest person response.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM person_feed
    ) WHERE rn = 1
),
states AS (
    SELECT season, player_id,
        CASE WHEN NOT json_valid(body) THEN 'malformed'
             WHEN (body->'people') IS NULL OR json_type(body->'people') = 'NULL' THEN 'absent'
             WHEN json_array_length(body->'people') = 0 THEN 'empty' ELSE 'found' END AS people_state,
        CASE WHEN json_valid(body) THEN body->'$.people[0]' END AS p
    FROM latest
)
SELECT season, player_id, people_state,
    CASE WHEN people_state = 'found' THEN p->>'firstName' END AS first_name,
    CASE WHEN people_state = 'found' THEN p->>'lastName' END AS last_name,
    CASE WHEN people_state = 'found' THEN p->>'fullName' END AS full_name,
    CASE WHEN people_state = 'found' THEN p->>'primaryNumber' END AS primary_number,
    CASE WHEN people_state = 'found' THEN TRY_CAST(p->>'birthDate' AS DATE) END AS birth_date,
    CASE WHEN people_state = 'found' THEN TRY_CAST(round(TRY_CAST(p->>'currentAge' AS DOUBLE)) AS INTEGER) END AS current_age,
    CASE WHEN people_state = 'found' THEN p->>'birthCity' END AS birth_city,
    CASE WHEN people_state = 'found' THEN p->>'birthStateProvince' END AS birth_state_province,
    CASE WHEN people_state = 'found' THEN p->>'birthCountry' END AS birth_country,
    CASE WHEN people_state = 'found' THEN p->>'height' END AS height,
    CASE WHEN people_state = 'found' THEN p->>'weight' END AS weight,
    CASE WHEN people_state = 'found' THEN coalesce(TRY_CAST(p->>'active' AS BOOLEAN), false) END AS active,
    CASE WHEN people_state = 'found' THEN p->>'$.primaryPosition.code' END AS primary_position_code,
    CASE WHEN people_state = 'found' THEN p->>'$.primaryPosition.name' END AS primary_position_name,
    CASE WHEN people_state = 'found' THEN p->>'$.primaryPosition.type' END AS primary_position_type,
    CASE WHEN people_state = 'found' THEN p->>'$.primaryPosition.abbreviation' END AS primary_position_abbreviation,
    CASE WHEN people_state = 'found' THEN p->>'$.batSide.code' END AS bats,
    CASE WHEN people_state = 'found' THEN p->>'$.pitchHand.code' END AS throws,
    CASE WHEN people_state = 'found' THEN TRY_CAST(p->>'mlbDebutDate' AS DATE) END AS debut_date,
    CASE WHEN people_state = 'found' THEN p->>'serviceTime' END AS service_time,
    CASE WHEN people_state = 'found' THEN coalesce(TRY_CAST(p->>'rookieStatus' AS BOOLEAN), false) END AS rookie_status
FROM states
