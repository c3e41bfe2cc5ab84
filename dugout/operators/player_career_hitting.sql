-- Career hitting totals and rates, each player-season line counted once.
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
lines AS (
    SELECT player_id, season, hitting_games, hitting_ab, hitting_runs, hitting_hits, hitting_doubles, hitting_triples, hitting_hr, hitting_rbi, hitting_bb, hitting_so, hitting_sb, hitting_cs, hitting_hbp, hitting_ops FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY loaded_timestamp DESC NULLS LAST, team_id DESC NULLS LAST, hitting_games DESC NULLS LAST, hitting_ab DESC NULLS LAST, hitting_runs DESC NULLS LAST, hitting_hits DESC NULLS LAST, hitting_doubles DESC NULLS LAST, hitting_triples DESC NULLS LAST, hitting_hr DESC NULLS LAST, hitting_rbi DESC NULLS LAST, hitting_bb DESC NULLS LAST, hitting_so DESC NULLS LAST, hitting_sb DESC NULLS LAST, hitting_cs DESC NULLS LAST, hitting_hbp DESC NULLS LAST, hitting_ops DESC NULLS LAST) AS rn
        FROM stg
        WHERE player_id IS NOT NULL AND season IS NOT NULL
          AND (hitting_ab > 0 OR hitting_games > 0) AND hitting_ab IS NOT NULL
    ) WHERE rn = 1
),
names AS (
    SELECT player_id, full_name AS player_name FROM (
        SELECT player_id, full_name, row_number() OVER (PARTITION BY player_id ORDER BY season DESC NULLS LAST,
            loaded_timestamp DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
            full_name DESC NULLS LAST) AS rn
        FROM stg WHERE player_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT t.player_id, n.player_name, first_season, last_season, seasons, games, at_bats, plate_appearances, hits,
    doubles, triples, home_runs, rbis, walks, hit_by_pitch, strikeouts, stolen_bases, total_bases,
    CAST(hits AS DOUBLE) / nullif(CAST(hits_ab AS DOUBLE), 0) AS career_avg,
    CAST(on_base AS DOUBLE) / nullif(CAST(on_base_pa AS DOUBLE), 0) AS career_obp,
    CAST(total_bases AS DOUBLE) / nullif(CAST(bases_ab AS DOUBLE), 0) AS career_slg,
    CAST(on_base AS DOUBLE) / nullif(CAST(on_base_pa AS DOUBLE), 0)
        + CAST(total_bases AS DOUBLE) / nullif(CAST(bases_ab AS DOUBLE), 0) AS career_ops
FROM (
    SELECT player_id, min(season) AS first_season, max(season) AS last_season, count(*) AS seasons,
        sum(hitting_games) AS games, sum(hitting_ab) AS at_bats,
        sum((hitting_ab + coalesce(hitting_bb, 0) + coalesce(hitting_hbp, 0))) AS plate_appearances, sum(hitting_hits) AS hits,
        sum(hitting_doubles) AS doubles, sum(hitting_triples) AS triples, sum(hitting_hr) AS home_runs,
        sum(hitting_rbi) AS rbis, sum(hitting_bb) AS walks, sum(hitting_hbp) AS hit_by_pitch,
        sum(hitting_so) AS strikeouts, sum(hitting_sb) AS stolen_bases,
        sum(hitting_hits + hitting_doubles + 2 * hitting_triples + 3 * hitting_hr) AS total_bases,
        sum((hitting_ab + coalesce(hitting_bb, 0) + coalesce(hitting_hbp, 0)) - hitting_ab + hitting_hits) AS on_base, sum((hitting_ab + coalesce(hitting_bb, 0) + coalesce(hitting_hbp, 0))) FILTER (WHERE hitting_hits IS NOT NULL) AS on_base_pa,
        sum(hitting_ab) FILTER (WHERE hitting_hits IS NOT NULL) AS hits_ab,
        sum(hitting_ab) FILTER (WHERE (hitting_hits + hitting_doubles + 2 * hitting_triples + 3 * hitting_hr) IS NOT NULL) AS bases_ab
    FROM lines GROUP BY player_id
) t LEFT JOIN names n USING (player_id)
