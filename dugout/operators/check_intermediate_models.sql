-- Declared checks of the season models, one row each.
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
hitting AS (
    SELECT player_id, team_id, season, player_team_season_key,
        hitting_games, hitting_ab, hitting_runs, hitting_hits, hitting_doubles, hitting_triples, hitting_hr,
        hitting_rbi, hitting_bb, hitting_so, hitting_sb, hitting_cs, hitting_hbp, hitting_ibb,
        hitting_hits - hitting_doubles - hitting_triples - hitting_hr AS hitting_singles,
        hitting_ab + hitting_bb + hitting_hbp AS hitting_pa,
        (hitting_hits - hitting_doubles - hitting_triples - hitting_hr) + 2 * hitting_doubles
            + 3 * hitting_triples + 4 * hitting_hr AS hitting_tb,
        hitting_avg, hitting_obp, hitting_slg, hitting_ops,
        coalesce(hitting_ab + hitting_bb + hitting_hbp >= 502, false) AS is_qualified_hitter
    FROM stg
    WHERE (hitting_ab > 0 OR hitting_games > 0) AND hitting_ab IS NOT NULL
),
pitching AS (
    SELECT player_id, team_id, season, player_team_season_key,
        pitching_games, pitching_gs, pitching_wins, pitching_losses, pitching_sv, pitching_holds, pitching_ip,
        pitching_hits, pitching_runs, pitching_er, pitching_hr, pitching_bb, pitching_so,
        pitching_era, pitching_whip, pitching_avg, pitching_k9,
        coalesce(pitching_ip >= 162, false) AS is_qualified_pitcher,
        CASE WHEN pitching_games > 0 AND pitching_gs / pitching_games >= 0.5 THEN 'Starter'
             WHEN pitching_sv >= 3 THEN 'Closer' ELSE 'Reliever' END AS pitcher_role
    FROM stg
    WHERE (pitching_ip > 0 OR pitching_games > 0) AND pitching_ip IS NOT NULL
),
fielding AS (
    SELECT player_id, team_id, season, fielding_position AS position_code, player_team_season_position_key,
        fielding_games, fielding_gs, fielding_innings, fielding_putouts, fielding_assists, fielding_errors,
        fielding_doubleplays, fielding_percentage,
        fielding_putouts + fielding_assists + fielding_errors AS fielding_chances,
        coalesce(fielding_games >= 81, false) AS is_qualified_fielder,
        CASE WHEN fielding_position = 'P' THEN 'Pitcher' WHEN fielding_position = 'C' THEN 'Catcher'
             WHEN fielding_position IN ('1B', '2B', '3B', 'SS') THEN 'Infield'
             WHEN fielding_position IN ('LF', 'CF', 'RF') THEN 'Outfield'
             WHEN fielding_position = 'DH' THEN 'Designated Hitter' ELSE 'Unknown' END AS position_type
    FROM stg
    WHERE fielding_games > 0 AND fielding_position IS NOT NULL
)
SELECT 'hitting_seasons' AS model, 'player_team_season_key' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM hitting WHERE player_team_season_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'hitting_seasons' AS model, 'player_team_season_key' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT player_team_season_key FROM hitting WHERE player_team_season_key IS NOT NULL GROUP BY player_team_season_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'hitting_seasons' AS model, 'hitting_pa' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM hitting WHERE hitting_pa IS NOT NULL AND NOT (hitting_pa BETWEEN 0 AND 800)) AS BIGINT) AS failures
UNION ALL
SELECT 'pitching_seasons' AS model, 'player_team_season_key' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM pitching WHERE player_team_season_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'pitching_seasons' AS model, 'player_team_season_key' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT player_team_season_key FROM pitching WHERE player_team_season_key IS NOT NULL GROUP BY player_team_season_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'pitching_seasons' AS model, 'pitching_ip' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM pitching WHERE pitching_ip IS NOT NULL AND NOT (pitching_ip BETWEEN 0 AND 300)) AS BIGINT) AS failures
UNION ALL
SELECT 'pitching_seasons' AS model, 'pitcher_role' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT pitcher_role) FROM pitching WHERE pitcher_role IS NOT NULL AND pitcher_role NOT IN ('Starter', 'Closer', 'Reliever')) AS BIGINT) AS failures
UNION ALL
SELECT 'fielding_seasons' AS model, 'player_team_season_position_key' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM fielding WHERE player_team_season_position_key IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'fielding_seasons' AS model, 'player_team_season_position_key' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT player_team_season_position_key FROM fielding WHERE player_team_season_position_key IS NOT NULL GROUP BY player_team_season_position_key HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'fielding_seasons' AS model, 'fielding_games' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM fielding WHERE fielding_games IS NOT NULL AND NOT (fielding_games BETWEEN 1 AND 162)) AS BIGINT) AS failures
UNION ALL
SELECT 'fielding_seasons' AS model, 'position_type' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT position_type) FROM fielding WHERE position_type IS NOT NULL AND position_type NOT IN ('Pitcher', 'Catcher', 'Infield', 'Outfield', 'Designated Hitter', 'Unknown')) AS BIGINT) AS failures
