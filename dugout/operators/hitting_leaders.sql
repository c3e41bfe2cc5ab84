-- Each season's hitting leaders in six categories.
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
players AS (SELECT DISTINCT player_id FROM stg WHERE player_id IS NOT NULL),
teams AS (SELECT DISTINCT team_id, team_name FROM stg WHERE team_id IS NOT NULL),
seasons AS (SELECT DISTINCT season FROM stg WHERE season IS NOT NULL),
hf AS (
    SELECT h.*, t.team_name FROM hitting h
    JOIN players USING (player_id) JOIN teams t USING (team_id) JOIN seasons USING (season)
),
pf AS (
    SELECT p.*, t.team_name FROM pitching p
    JOIN players USING (player_id) JOIN teams t USING (team_id) JOIN seasons USING (season)
),
named AS (
    SELECT player_id, full_name AS player_name FROM (
        SELECT player_id, full_name, row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST,
            loaded_timestamp DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
            full_name DESC NULLS LAST) AS rn
        FROM stg WHERE player_id IS NOT NULL
    ) WHERE rn = 1
),
hfn AS (
    SELECT hf.*, n.player_name,
        CAST(0.72 * hitting_bb + 0.75 * hitting_hbp + 0.90 * hitting_singles + 1.25 * hitting_doubles
             + 1.60 * hitting_triples + 2.05 * hitting_hr AS DOUBLE) / nullif(CAST(hitting_pa AS DOUBLE), 0) AS woba
    FROM hf JOIN named n USING (player_id)
),
batting_avg AS (
    SELECT season, player_name AS batting_avg_leader, hitting_avg AS batting_avg_value FROM (
        SELECT season, player_name, hitting_avg, row_number() OVER (PARTITION BY season ORDER BY hitting_avg DESC, player_name DESC NULLS LAST) AS rn
        FROM hfn WHERE hitting_avg IS NOT NULL AND is_qualified_hitter
    ) WHERE rn = 1
),
home_run AS (
    SELECT season, player_name AS home_run_leader, hitting_hr AS home_run_value FROM (
        SELECT season, player_name, hitting_hr, row_number() OVER (PARTITION BY season ORDER BY hitting_hr DESC, player_name DESC NULLS LAST) AS rn
        FROM hfn WHERE hitting_hr IS NOT NULL
    ) WHERE rn = 1
),
rbi AS (
    SELECT season, player_name AS rbi_leader, hitting_rbi AS rbi_value FROM (
        SELECT season, player_name, hitting_rbi, row_number() OVER (PARTITION BY season ORDER BY hitting_rbi DESC, player_name DESC NULLS LAST) AS rn
        FROM hfn WHERE hitting_rbi IS NOT NULL
    ) WHERE rn = 1
),
stolen_base AS (
    SELECT season, player_name AS stolen_base_leader, hitting_sb AS stolen_base_value FROM (
        SELECT season, player_name, hitting_sb, row_number() OVER (PARTITION BY season ORDER BY hitting_sb DESC, player_name DESC NULLS LAST) AS rn
        FROM hfn WHERE hitting_sb IS NOT NULL
    ) WHERE rn = 1
),
ops AS (
    SELECT season, player_name AS ops_leader, hitting_ops AS ops_value FROM (
        SELECT season, player_name, hitting_ops, row_number() OVER (PARTITION BY season ORDER BY hitting_ops DESC, player_name DESC NULLS LAST) AS rn
        FROM hfn WHERE hitting_ops IS NOT NULL AND is_qualified_hitter
    ) WHERE rn = 1
),
woba AS (
    SELECT season, player_name AS woba_leader, woba AS woba_value FROM (
        SELECT season, player_name, woba, row_number() OVER (PARTITION BY season ORDER BY woba DESC, player_name DESC NULLS LAST) AS rn
        FROM hfn WHERE woba IS NOT NULL AND is_qualified_hitter
    ) WHERE rn = 1
)
SELECT s.season, batting_avg.batting_avg_leader, batting_avg.batting_avg_value, home_run.home_run_leader, home_run.home_run_value, rbi.rbi_leader, rbi.rbi_value, stolen_base.stolen_base_leader, stolen_base.stolen_base_value, ops.ops_leader, ops.ops_value, woba.woba_leader, woba.woba_value
FROM (SELECT DISTINCT season FROM hfn) s LEFT JOIN batting_avg USING (season) LEFT JOIN home_run USING (season) LEFT JOIN rbi USING (season) LEFT JOIN stolen_base USING (season) LEFT JOIN ops USING (season) LEFT JOIN woba USING (season)
