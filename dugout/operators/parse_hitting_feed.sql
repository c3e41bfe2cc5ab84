-- Latest regular-season line per player and season from hitting_feed.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM hitting_feed
    ) WHERE rn = 1
),
lines AS (
    SELECT season, player_id, CASE WHEN json_valid(body) THEN body->'$.stats[0].splits[0].stat' END AS s
    FROM latest
)
SELECT season, player_id,
    s->>'$.avg' AS hitting_avg,
    s->>'$.obp' AS hitting_obp,
    s->>'$.slg' AS hitting_slg,
    s->>'$.ops' AS hitting_ops,
    s->>'$.gamesPlayed' AS hitting_games,
    s->>'$.atBats' AS hitting_ab,
    s->>'$.runs' AS hitting_runs,
    s->>'$.hits' AS hitting_hits,
    s->>'$.doubles' AS hitting_doubles,
    s->>'$.triples' AS hitting_triples,
    s->>'$.homeRuns' AS hitting_hr,
    s->>'$.rbi' AS hitting_rbi,
    s->>'$.baseOnBalls' AS hitting_bb,
    s->>'$.strikeOuts' AS hitting_so,
    s->>'$.stolenBases' AS hitting_sb,
    s->>'$.caughtStealing' AS hitting_cs,
    s->>'$.hitByPitch' AS hitting_hbp,
    s->>'$.intentionalWalks' AS hitting_ibb
FROM lines
