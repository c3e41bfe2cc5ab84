-- Declared checks of the three reports, one row each.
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
),
th AS (
    SELECT team_id, season, team_name, sum(hitting_runs) AS team_runs_scored
    FROM hf GROUP BY team_id, season, team_name
),
tp AS (
    SELECT team_id, season, team_name, sum(pitching_wins) AS team_wins, sum(pitching_losses) AS team_losses,
        CAST(sum(CAST(pitching_ip AS DECIMAL(20, 6))) AS DOUBLE) AS team_innings_pitched, sum(pitching_er) AS team_earned_runs_allowed,
        sum(pitching_runs) AS team_runs_allowed
    FROM pf GROUP BY team_id, season, team_name
),
player_report AS (
    SELECT coalesce(h.player_id, p.player_id) AS player_id, coalesce(h.team_id, p.team_id) AS team_id,
        coalesce(h.season, p.season) AS season, h.player_id IS NOT NULL AS has_h, p.player_id IS NOT NULL AS has_p,
        h.is_qualified_hitter, p.is_qualified_pitcher
    FROM hf h FULL OUTER JOIN pf p ON h.player_id = p.player_id AND h.team_id = p.team_id AND h.season = p.season
),
treport AS (
    SELECT t.team_id, h.season,
        CAST(p.team_wins AS DOUBLE) / nullif(CAST(p.team_wins + p.team_losses AS DOUBLE), 0) AS team_win_pct,
        power(CAST(h.team_runs_scored AS DOUBLE), 2) / nullif(power(CAST(h.team_runs_scored AS DOUBLE), 2)
            + power(CAST(p.team_runs_allowed AS DOUBLE), 2), 0) AS pythagorean_win_pct
    FROM teams t JOIN th h ON h.team_id = t.team_id JOIN tp p ON p.team_id = t.team_id AND p.season = h.season
),
leaders AS (
    SELECT h.season, h.batting_avg_value FROM (
        SELECT season, max(CASE WHEN is_qualified_hitter THEN hitting_avg END) AS batting_avg_value FROM hf GROUP BY season
    ) h JOIN (SELECT DISTINCT season FROM pf) p USING (season)
),
preport AS (
    SELECT player_id,
        CASE WHEN has_h AND has_p THEN 'Two-Way Player' WHEN has_h THEN 'Position Player'
             WHEN has_p THEN 'Pitcher' ELSE 'Unknown' END AS player_type,
        CASE WHEN is_qualified_hitter AND NOT is_qualified_pitcher THEN 'Hitter'
             WHEN is_qualified_pitcher AND NOT is_qualified_hitter THEN 'Pitcher'
             WHEN is_qualified_hitter AND is_qualified_pitcher THEN 'Two-Way' ELSE 'Bench/Utility' END AS primary_skill
    FROM player_report
)
SELECT 'player_season_report' AS model, 'player_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM preport WHERE player_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'player_season_report' AS model, 'player_type' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT player_type) FROM preport WHERE player_type IS NOT NULL AND player_type NOT IN ('Two-Way Player', 'Position Player', 'Pitcher', 'Unknown')) AS BIGINT) AS failures
UNION ALL
SELECT 'player_season_report' AS model, 'primary_skill' AS column_name, 'accepted_values' AS check_name, CAST((SELECT count(DISTINCT primary_skill) FROM preport WHERE primary_skill IS NOT NULL AND primary_skill NOT IN ('Hitter', 'Pitcher', 'Two-Way', 'Bench/Utility')) AS BIGINT) AS failures
UNION ALL
SELECT 'team_season_report' AS model, 'team_id' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM treport WHERE team_id IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'team_season_report' AS model, 'season' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM treport WHERE season IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'team_season_report' AS model, 'team_win_pct' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM treport WHERE team_win_pct IS NOT NULL AND NOT (team_win_pct BETWEEN 0 AND 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'team_season_report' AS model, 'pythagorean_win_pct' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM treport WHERE pythagorean_win_pct IS NOT NULL AND NOT (pythagorean_win_pct BETWEEN 0 AND 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'league_leaders' AS model, 'season' AS column_name, 'not_null' AS check_name, CAST((SELECT count(*) FROM leaders WHERE season IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'league_leaders' AS model, 'season' AS column_name, 'unique' AS check_name, CAST((SELECT count(*) FROM (SELECT season FROM leaders WHERE season IS NOT NULL GROUP BY season HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'league_leaders' AS model, 'batting_avg_value' AS column_name, 'between' AS check_name, CAST((SELECT count(*) FROM leaders WHERE batting_avg_value IS NOT NULL AND NOT (batting_avg_value BETWEEN 0.2 AND 0.5)) AS BIGINT) AS failures
