-- Main fielding position line per player and season from the latest response.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM fielding_feed
    ) WHERE rn = 1
),
splits AS (
    SELECT season, player_id, unnest(sp) AS s, unnest(generate_series(1, len(sp))) AS idx
    FROM (SELECT season, player_id,
                 CASE WHEN json_valid(body) THEN TRY_CAST(body->'$.stats[0].splits' AS JSON[]) END AS sp
          FROM latest)
),
pick AS (
    SELECT season, player_id, s->'stat' AS st FROM (
        SELECT *, row_number() OVER (PARTITION BY season, player_id
            ORDER BY coded DESC, CASE WHEN coded THEN g END DESC NULLS LAST, idx) AS rn
        FROM (SELECT *, coalesce(s->>'$.stat.position.code' <> '', false) AS coded,
                     coalesce(TRY_CAST(s->>'$.stat.games' AS DOUBLE), 0) AS g
              FROM splits)
    ) WHERE rn = 1
)
SELECT l.season, l.player_id,
    st->>'$.position.code' AS fielding_position,
    st->>'$.games' AS fielding_games,
    st->>'$.gamesStarted' AS fielding_gs,
    st->>'$.innings' AS fielding_innings,
    st->>'$.chances' AS fielding_chances,
    st->>'$.putOuts' AS fielding_putouts,
    st->>'$.assists' AS fielding_assists,
    st->>'$.errors' AS fielding_errors,
    st->>'$.doublePlays' AS fielding_doubleplays,
    st->>'$.fielding' AS fielding_fieldingpercentage
FROM latest l LEFT JOIN pick p USING (season, player_id)
