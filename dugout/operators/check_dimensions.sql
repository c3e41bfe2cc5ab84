-- Declared checks of the four dimensions, one row each.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH stg AS (
    SELECT
        PLAYER_ID AS player_id,
        TEAM_ID AS team_id,
        SEASON AS season,
        FIRST_NAME AS first_name,
        LAST_NAME AS last_name,
        FULL_NAME AS full_name,
        BIRTH_DATE AS birth_date,
        BIRTH_CITY AS birth_city,
        BIRTH_STATE_PROVINCE AS birth_state,
        BIRTH_COUNTRY AS birth_country,
        HEIGHT AS height,
        WEIGHT AS weight,
        BATS AS bats,
        THROWS AS throws,
        DEBUT_DATE AS debut_date,
        POSITION_CODE AS position_code,
        POSITION_NAME AS position_name,
        PRIMARY_POSITION_CODE AS primary_position_code,
        PRIMARY_POSITION_NAME AS primary_position_name,
        TEAM_NAME AS team_name,
        JERSEY_NUMBER AS jersey_number,
        STATUS AS player_status,
        try_cast(round(try_cast(HITTING_GAMES AS DOUBLE)) AS INTEGER) AS hitting_games,
        try_cast(round(try_cast(HITTING_AB AS DOUBLE)) AS INTEGER) AS hitting_ab,
        try_cast(round(try_cast(HITTING_RUNS AS DOUBLE)) AS INTEGER) AS hitting_runs,
        try_cast(round(try_cast(HITTING_HITS AS DOUBLE)) AS INTEGER) AS hitting_hits,
        try_cast(round(try_cast(HITTING_DOUBLES AS DOUBLE)) AS INTEGER) AS hitting_doubles,
        try_cast(round(try_cast(HITTING_TRIPLES AS DOUBLE)) AS INTEGER) AS hitting_triples,
        try_cast(round(try_cast(HITTING_HR AS DOUBLE)) AS INTEGER) AS hitting_hr,
        try_cast(round(try_cast(HITTING_RBI AS DOUBLE)) AS INTEGER) AS hitting_rbi,
        try_cast(round(try_cast(HITTING_BB AS DOUBLE)) AS INTEGER) AS hitting_bb,
        try_cast(round(try_cast(HITTING_SO AS DOUBLE)) AS INTEGER) AS hitting_so,
        try_cast(round(try_cast(HITTING_SB AS DOUBLE)) AS INTEGER) AS hitting_sb,
        try_cast(round(try_cast(HITTING_CS AS DOUBLE)) AS INTEGER) AS hitting_cs,
        try_cast(round(try_cast(HITTING_HBP AS DOUBLE)) AS INTEGER) AS hitting_hbp,
        try_cast(round(try_cast(HITTING_IBB AS DOUBLE)) AS INTEGER) AS hitting_ibb,
        try_cast(HITTING_AVG AS DOUBLE) AS hitting_avg,
        try_cast(HITTING_OBP AS DOUBLE) AS hitting_obp,
        try_cast(HITTING_SLG AS DOUBLE) AS hitting_slg,
        try_cast(HITTING_OPS AS DOUBLE) AS hitting_ops,
        try_cast(round(try_cast(PITCHING_GAMES AS DOUBLE)) AS INTEGER) AS pitching_games,
        try_cast(round(try_cast(PITCHING_GS AS DOUBLE)) AS INTEGER) AS pitching_gs,
        try_cast(round(try_cast(PITCHING_WINS AS DOUBLE)) AS INTEGER) AS pitching_wins,
        try_cast(round(try_cast(PITCHING_LOSSES AS DOUBLE)) AS INTEGER) AS pitching_losses,
        try_cast(round(try_cast(PITCHING_SV AS DOUBLE)) AS INTEGER) AS pitching_sv,
        try_cast(round(try_cast(PITCHING_HOLDS AS DOUBLE)) AS INTEGER) AS pitching_holds,
        try_cast(PITCHING_IP AS DOUBLE) AS pitching_ip,
        try_cast(round(try_cast(PITCHING_HITS AS DOUBLE)) AS INTEGER) AS pitching_hits,
        try_cast(round(try_cast(PITCHING_RUNS AS DOUBLE)) AS INTEGER) AS pitching_runs,
        try_cast(round(try_cast(PITCHING_ER AS DOUBLE)) AS INTEGER) AS pitching_er,
        try_cast(round(try_cast(PITCHING_HR AS DOUBLE)) AS INTEGER) AS pitching_hr,
        try_cast(round(try_cast(PITCHING_BB AS DOUBLE)) AS INTEGER) AS pitching_bb,
        try_cast(round(try_cast(PITCHING_SO AS DOUBLE)) AS INTEGER) AS pitching_so,
        try_cast(PITCHING_ERA AS DOUBLE) AS pitching_era,
        try_cast(PITCHING_WHIP AS DOUBLE) AS pitching_whip,
        try_cast(PITCHING_AVG AS DOUBLE) AS pitching_avg,
        try_cast(PITCHING_K9 AS DOUBLE) AS pitching_k9,
        FIELDING_POSITION AS fielding_position,
        try_cast(round(try_cast(FIELDING_GAMES AS DOUBLE)) AS INTEGER) AS fielding_games,
        try_cast(round(try_cast(FIELDING_GS AS DOUBLE)) AS INTEGER) AS fielding_gs,
        try_cast(FIELDING_INNINGS AS DOUBLE) AS fielding_innings,
        try_cast(round(try_cast(FIELDING_PUTOUTS AS DOUBLE)) AS INTEGER) AS fielding_putouts,
        try_cast(round(try_cast(FIELDING_ASSISTS AS DOUBLE)) AS INTEGER) AS fielding_assists,
        try_cast(round(try_cast(FIELDING_ERRORS AS DOUBLE)) AS INTEGER) AS fielding_errors,
        try_cast(round(try_cast(FIELDING_DOUBLEPLAYS AS DOUBLE)) AS INTEGER) AS fielding_doubleplays,
        try_cast(FIELDING_FIELDINGPERCENTAGE AS DOUBLE) AS fielding_percentage,
        LOADED_TIMESTAMP AS loaded_timestamp,
        md5(concat_ws('-', coalesce(CAST(PLAYER_ID AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(TEAM_ID AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(SEASON AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_team_season_key,
        md5(concat_ws('-', coalesce(CAST(PLAYER_ID AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(TEAM_ID AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(SEASON AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(FIELDING_POSITION AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_team_season_position_key
    FROM roster_loads
),
pdim AS (
    SELECT player_id, full_name,
        CASE WHEN extract(year FROM current_date) - career_last_season <= 1 THEN 'Active' ELSE 'Retired' END AS player_status
    FROM (
        SELECT player_id, full_name, max(season) OVER (PARTITION BY player_id) AS career_last_season,
            row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST, loaded_timestamp DESC NULLS LAST,
                first_name DESC NULLS LAST, last_name DESC NULLS LAST, full_name DESC NULLS LAST) AS rn
        FROM stg WHERE player_id IS NOT NULL
    ) WHERE rn = 1
),
tdim AS (SELECT DISTINCT team_id, team_name FROM stg WHERE team_id IS NOT NULL),
sdim AS (
    SELECT season, CASE WHEN season < extract(year FROM current_date) THEN 'Completed'
        WHEN season = extract(year FROM current_date) THEN 'Current' ELSE 'Future' END AS season_status
    FROM (SELECT DISTINCT season FROM stg WHERE season IS NOT NULL)
),
posdim AS (
    SELECT position_code, coalesce(position_name, position_code) AS position_name,
        CASE WHEN position_code = 'P' THEN 'Pitcher' WHEN position_code = 'C' THEN 'Catcher'
             WHEN position_code IN ('1B', '2B', '3B', 'SS') THEN 'Infield'
             WHEN position_code IN ('LF', 'CF', 'RF') THEN 'Outfield'
             WHEN position_code = 'DH' THEN 'Designated Hitter' ELSE 'Other' END AS position_group
    FROM (
        SELECT DISTINCT position_code, position_name FROM stg WHERE position_code IS NOT NULL
        UNION ALL
        SELECT DISTINCT fielding_position, CAST(NULL AS VARCHAR) FROM stg
        WHERE fielding_position IS NOT NULL
          AND fielding_position NOT IN (SELECT position_code FROM stg WHERE position_code IS NOT NULL)
    )
)
SELECT 'player_dimension' AS model, 'player_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM pdim WHERE player_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'player_dimension' AS model, 'player_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT player_id FROM pdim WHERE player_id IS NOT NULL GROUP BY player_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'player_dimension' AS model, 'full_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM pdim WHERE full_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'player_dimension' AS model, 'player_status' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT player_status) FROM pdim WHERE player_status IS NOT NULL AND player_status NOT IN ('Active', 'Retired')) AS BIGINT) AS failures
UNION ALL
SELECT 'team_dimension' AS model, 'team_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM tdim WHERE team_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'team_dimension' AS model, 'team_id' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT team_id FROM tdim WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'team_dimension' AS model, 'team_name' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM tdim WHERE team_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'season_dimension' AS model, 'season' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM sdim WHERE season IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'season_dimension' AS model, 'season' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT season FROM sdim WHERE season IS NOT NULL GROUP BY season HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'season_dimension' AS model, 'season_status' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT season_status) FROM sdim WHERE season_status IS NOT NULL AND season_status NOT IN ('Completed', 'Current', 'Future')) AS BIGINT) AS failures
UNION ALL
SELECT 'position_dimension' AS model, 'position_code' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM posdim WHERE position_code IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'position_dimension' AS model, 'position_code' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT position_code FROM posdim WHERE position_code IS NOT NULL GROUP BY position_code HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'position_dimension' AS model, 'position_group' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT position_group) FROM posdim WHERE position_group IS NOT NULL AND position_group NOT IN ('Pitcher', 'Catcher', 'Infield', 'Outfield', 'Designated Hitter', 'Other')) AS BIGINT) AS failures
