-- Player-season-position fielding fact.
-- Without the build-time audit columns.  DuckDB dialect, over the input tables registered as views.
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
pb AS (
    SELECT player_id, first_name, last_name, full_name, birth_date, birth_city, birth_state, birth_country, height, weight, bats, throws, debut_date, primary_position_code, primary_position_name FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST, loaded_timestamp DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, full_name DESC NULLS LAST, birth_date DESC NULLS LAST, birth_city DESC NULLS LAST, birth_state DESC NULLS LAST, birth_country DESC NULLS LAST, height DESC NULLS LAST, weight DESC NULLS LAST, bats DESC NULLS LAST, throws DESC NULLS LAST, debut_date DESC NULLS LAST, primary_position_code DESC NULLS LAST, primary_position_name DESC NULLS LAST) AS rn
        FROM stg WHERE player_id IS NOT NULL
    ) WHERE rn = 1
),
td AS (
    SELECT DISTINCT s.team_id, s.team_name, h.first_season_in_data, h.last_season_in_data
    FROM stg s JOIN (SELECT team_id, min(season) AS first_season_in_data, max(season) AS last_season_in_data
                     FROM stg WHERE team_id IS NOT NULL GROUP BY team_id) h USING (team_id)
),
sd AS (
    SELECT season, season AS season_year, 'MLB ' || CAST(season AS VARCHAR) || ' Season' AS season_name,
        CASE WHEN season < extract(year FROM current_date) THEN 'Completed' WHEN season = extract(year FROM current_date) THEN 'Current' ELSE 'Future' END AS season_status,
        CAST(season - season % 10 AS INTEGER) AS decade
    FROM (SELECT DISTINCT season FROM stg WHERE season IS NOT NULL)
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
posd AS (
    SELECT position_code, position_name, position_group,
        CAST(CASE position_code WHEN 'C' THEN 1 WHEN '1B' THEN 2 WHEN '2B' THEN 3 WHEN '3B' THEN 4 WHEN 'SS' THEN 5
             WHEN 'LF' THEN 6 WHEN 'CF' THEN 7 WHEN 'RF' THEN 8 WHEN 'DH' THEN 9 WHEN 'P' THEN 10 ELSE 99 END AS INTEGER)
            AS position_sort_order
    FROM posdim
),
hlg AS (SELECT season, avg(hitting_ops) AS lg FROM hitting WHERE is_qualified_hitter GROUP BY season),
plg AS (SELECT season, avg(pitching_era) AS lg FROM pitching WHERE is_qualified_pitcher GROUP BY season),
hx AS (
    SELECT r.*, pb.full_name AS player_name, pb.primary_position_code, pb.primary_position_name, t.team_name,
        s.season_status
    FROM hitting r JOIN pb USING (player_id) JOIN td t USING (team_id) JOIN sd s USING (season)
),
px AS (
    SELECT r.*, pb.full_name AS player_name, pb.primary_position_code, pb.primary_position_name, t.team_name,
        s.season_status
    FROM pitching r JOIN pb USING (player_id) JOIN td t USING (team_id) JOIN sd s USING (season)
),
fx AS (
    SELECT r.*, pb.full_name AS player_name, pb.primary_position_code, pb.primary_position_name, t.team_name,
        s.season_status
    FROM fielding r JOIN pb USING (player_id) JOIN td t USING (team_id) JOIN sd s USING (season)
)
SELECT player_team_season_position_key, player_id, team_id, season, position_code, player_name, team_name,
    season_status, position_name, position_group, fielding_games, fielding_gs, fielding_innings, fielding_putouts, fielding_assists, fielding_errors, fielding_doubleplays, fielding_percentage, fielding_chances,
    CAST((fielding_putouts + fielding_assists) AS DOUBLE) / nullif(CAST((fielding_games) AS DOUBLE), 0) AS range_factor_per_game,
    CAST((fielding_putouts + fielding_assists) AS DOUBLE) / nullif(CAST((fielding_innings) AS DOUBLE), 0) * 9 AS range_factor_per_9,
    CAST((fielding_putouts + fielding_assists) AS DOUBLE) / nullif(CAST((fielding_chances) AS DOUBLE), 0) AS zone_rating,
    CAST((fielding_percentage) AS DOUBLE) / nullif(CAST((b.fp) AS DOUBLE), 0) * 100 AS normalized_fielding_pct,
    CAST((CAST((fielding_putouts + fielding_assists) AS DOUBLE) / nullif(CAST((fielding_games) AS DOUBLE), 0)) AS DOUBLE) / nullif(CAST((b.rf) AS DOUBLE), 0) * 100 AS normalized_range_factor,
    CAST((fielding_errors) AS DOUBLE) / nullif(CAST((fielding_games) AS DOUBLE), 0) AS errors_per_game,
    CAST((fielding_doubleplays) AS DOUBLE) / nullif(CAST((fielding_games) AS DOUBLE), 0) AS double_plays_per_game,
    CAST((fielding_assists) AS DOUBLE) / nullif(CAST((fielding_chances) AS DOUBLE), 0) AS assist_rate,
    position_type, is_qualified_fielder
FROM fx JOIN posd USING (position_code)
LEFT JOIN (SELECT season, position_code, avg(fielding_percentage) AS fp, avg(CAST((fielding_putouts + fielding_assists) AS DOUBLE) / nullif(CAST((fielding_games) AS DOUBLE), 0)) AS rf
           FROM fielding WHERE is_qualified_fielder GROUP BY season, position_code) b USING (season, position_code)
