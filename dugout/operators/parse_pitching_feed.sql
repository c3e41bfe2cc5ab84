-- Latest regular-season line per player and season from pitching_feed.
-- DuckDB dialect, over the input tables registered as views under their names.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY season, player_id ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM pitching_feed
    ) WHERE rn = 1
),
lines AS (
    SELECT season, player_id, CASE WHEN json_valid(body) THEN body->'$.stats[0].splits[0].stat' END AS s
    FROM latest
)
SELECT season, player_id,
    s->>'$.wins' AS pitching_wins,
    s->>'$.losses' AS pitching_losses,
    s->>'$.era' AS pitching_era,
    s->>'$.gamesPlayed' AS pitching_games,
    s->>'$.gamesStarted' AS pitching_gs,
    s->>'$.completeGames' AS pitching_cg,
    s->>'$.shutouts' AS pitching_sho,
    s->>'$.saves' AS pitching_sv,
    s->>'$.holds' AS pitching_holds,
    s->>'$.inningsPitched' AS pitching_ip,
    s->>'$.hits' AS pitching_hits,
    s->>'$.runs' AS pitching_runs,
    s->>'$.earnedRuns' AS pitching_er,
    s->>'$.homeRuns' AS pitching_hr,
    s->>'$.baseOnBalls' AS pitching_bb,
    s->>'$.strikeOuts' AS pitching_so,
    s->>'$.whip' AS pitching_whip,
    s->>'$.avg' AS pitching_avg,
    s->>'$.strikeoutsPer9Inn' AS pitching_k9
FROM lines
