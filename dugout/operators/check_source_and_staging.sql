-- Declared checks of the raw table and staging, one row each.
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
)
SELECT 'roster_loads' AS model, 'PLAYER_ID' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM roster_loads WHERE PLAYER_ID IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'roster_loads' AS model, 'TEAM_ID' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM roster_loads WHERE TEAM_ID IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'roster_loads' AS model, 'SEASON' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM roster_loads WHERE SEASON IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_rosters' AS model, 'player_id,team_id,season' AS column_name, 'unique_combination' AS check_name, CAST((SELECT count(*) FROM (SELECT player_id, team_id, season FROM stg GROUP BY player_id, team_id, season HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_rosters' AS model, 'player_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg WHERE player_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_rosters' AS model, 'team_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg WHERE team_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_rosters' AS model, 'season' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM stg WHERE season IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_rosters' AS model, 'season' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM stg WHERE season IS NOT NULL AND NOT (season BETWEEN 2020 AND 2024)) AS BIGINT) AS failures
UNION ALL
SELECT 'stage_rosters' AS model, 'hitting_avg' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM stg WHERE hitting_avg IS NOT NULL AND NOT (hitting_avg BETWEEN 0 AND 1)) AS BIGINT) AS failures
