"""Ingest of landed feed responses into the raw roster table.

The loader's per-team HTTP crawl becomes joins over landed responses: parse
each feed (narrow, per row), keep the latest response per request key with a
grouped ``max(struct(...))`` (partial aggregation, no window), then assemble
roster rows with equi-joins on (season, player_id) and a final join to the
small active-team listing.  Rosters of one team can be very long, so the
roster side is never shuffled on team_id unless the team listing is too large
for the planner to broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import sql_str
from dugout.functions.casts import to_int
from dugout.sources import feeds as FD
from dugout.sources.raw import RAW_COLUMNS

# Provenance text written into every loaded row.
SOURCE_TEXT = '{"source": "stats feed"}'


STRICT = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'odd')"


def elements(text: str) -> str:
    """The elements of a JSON list, each as text; NULL when ``text`` is something else."""
    return f"from_json(CASE WHEN startswith(ltrim({text}), '[') THEN {text} END, 'ARRAY<STRING>')"


def field(text: str, path: str) -> str:
    """What stands at a dotted path of a JSON object, as text."""
    return f"get_json_object({text}, '$.{path}')"


def readable(body: str = "body") -> str:
    """True when the text is one whole JSON value and nothing else.

    Counting elements is cheap but takes single quotes for double ones, so
    bodies with a single quote anywhere are parsed strictly as well.
    """
    listed = f"concat('[', {body}, ',0]')"
    return (f"(coalesce(json_array_length({listed}) = 2, false) AND "
            f"(NOT contains({body}, '\\'') OR from_json({listed}, 'ARRAY<STRING>', {STRICT}) IS NOT NULL))")


def payload(key: str, body: str = "body") -> str:
    """The elements of a readable body's list ``key``."""
    return elements(field(f"CASE WHEN {readable(body)} THEN {body} END", key))


def object_type(paths: list[str]) -> str:
    """The type of a JSON object with text at each of the dotted ``paths``."""
    inner: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        inner.setdefault(name, []).extend([rest] if rest else [])
    return f"STRUCT<{', '.join(f'{name}: {object_type(below) if below else 'STRING'}' for name, below in inner.items())}>"


def with_items(feed: DataFrame, key: str, leaves: dict[str, str]) -> DataFrame:
    """``feed`` with ``whole`` (the body is JSON) and ``items`` in place of the body.

    ``items`` are the elements of the body's list ``key``, or for ``stats`` the
    splits of its first element; each is a struct with the text at the path of
    every one of ``leaves`` (name -> dotted path).  A body that fits the
    expected types is parsed once; only one that doesn't is taken apart piece
    by piece, so that an odd value spoils nothing beside it.
    """
    element = object_type(list(leaves.values()))
    if key == "stats":
        schema, fast = f"stats ARRAY<STRUCT<splits: ARRAY<{element}>>>", "get(parsed.stats, 0).splits"
        pieces = elements(field(f"get({payload(key)}, 0)", "splits"))
    else:
        schema, fast, pieces = f"{key} ARRAY<{element}>", f"parsed.{key}", payload(key)
    item = lambda of: f"struct({', '.join(f'{of(path)} AS {name}' for name, path in leaves.items())})"
    keys = [c for c in feed.columns if c != "body"]
    return (feed.selectExpr(*keys, "body", f"{readable()} AS whole")
            .selectExpr("*", f"CASE WHEN whole AND startswith(ltrim(body), '{{') THEN "
                             f"from_json(body, {sql_str(f'{schema}, odd STRING')}, {STRICT}) END AS parsed")
            .selectExpr(*keys, "whole", f"CASE WHEN parsed.odd IS NULL THEN transform({fast}, e -> {item(lambda path: f'e.{path}')}) "
                                        f"ELSE transform({pieces}, e -> {item(lambda path: field('e', path))}) END AS items"))


def latest(*payload: str) -> str:
    """Latest response per key: newest fetched_at, then the larger response_id."""
    return f"max(struct(fetched_at, response_id, {', '.join(payload)})) AS r"


def parse_team_feed(team_feed: DataFrame) -> DataFrame:
    """Active top-level teams per season: one row per distinct (season, team_id, team_name)."""
    return (with_items(team_feed, "teams", FD.TEAM_FIELDS).selectExpr("season", "inline(items)")
            .where("try_cast(sport AS DOUBLE) = 1 AND try_cast(active AS BOOLEAN) = true AND try_cast(id AS BIGINT) IS NOT NULL")
            .selectExpr("season", "try_cast(id AS BIGINT) AS team_id", "name AS team_name")
            .distinct())


def parse_roster_feed(roster_feed: DataFrame) -> DataFrame:
    """One row per (season, team_id, player_id) from roster responses.

    The latest response listing the player wins (ties: larger response_id);
    within one body the first element wins.
    """
    e = (with_items(roster_feed, "roster", FD.ROSTER_FIELDS)
         .selectExpr("season", "team_id", "fetched_at", "response_id", "posexplode(items) AS (pos, e)")
         .selectExpr("*", "try_cast(e.id AS BIGINT) AS player_id")
         .where("player_id IS NOT NULL"))
    out = [name for name in FD.ROSTER_FIELDS if name != "id"]
    agg = e.groupBy("season", "team_id", "player_id").agg(F.expr(latest("-pos AS first", *[f"e.{c} AS {c}" for c in out])))
    return agg.selectExpr("season", "team_id", "player_id", *[f"r.{c} AS {c}" for c in out])


# person output columns that are not the text itself
_TYPED = {"birth_date": "try_to_date(p.birth_date, 'yyyy-MM-dd')", "debut_date": "try_to_date(p.debut_date, 'yyyy-MM-dd')",
          "current_age": to_int("p.current_age"), "active": "coalesce(try_cast(p.active AS BOOLEAN), false)",
          "rookie_status": "coalesce(try_cast(p.rookie_status AS BOOLEAN), false)"}
PERSON_COLUMNS = list(FD.PERSON_FIELDS)


def parse_person_feed(person_feed: DataFrame) -> DataFrame:
    """One biography per (season, player_id) from the latest person response.

    ``people_state`` is ``malformed`` (body does not parse), ``absent`` (no
    people key or null), ``empty`` (empty list) or ``found``; fields come
    from the first person only when found.  Bodies are parsed before the
    shuffle, so only the extracted fields travel.
    """
    j = with_items(person_feed, "people", FD.PERSON_FIELDS).selectExpr(
        "season", "player_id", "fetched_at", "response_id",
        "CASE WHEN NOT whole THEN 'malformed' WHEN items IS NULL THEN 'absent' "
        "WHEN size(items) = 0 THEN 'empty' ELSE 'found' END AS people_state", "get(items, 0) AS p")
    found = j.selectExpr("season", "player_id", "fetched_at", "response_id", "people_state",
                         *[f"CASE WHEN people_state = 'found' THEN {_TYPED.get(n, f'p.{n}')} END AS {n}" for n in PERSON_COLUMNS])
    agg = found.groupBy("season", "player_id").agg(F.expr(latest("people_state", *PERSON_COLUMNS)))
    return agg.selectExpr("season", "player_id", "r.people_state AS people_state",
                          *[f"r.{n} AS {n}" for n in PERSON_COLUMNS])


def _latest_line(feed: DataFrame, leaves: dict[str, str], line: str) -> DataFrame:
    lines = (with_items(feed, "stats", leaves).selectExpr("season", "player_id", "fetched_at", "response_id", f"{line} AS s"))
    agg = lines.groupBy("season", "player_id").agg(F.expr(latest(*[f"s.{c} AS {c}" for c in leaves])))
    return agg.selectExpr("season", "player_id", *[f"r.{c} AS {c}" for c in leaves])


def parse_hitting_feed(hitting_feed: DataFrame) -> DataFrame:
    """Regular-season hitting line per (season, player_id), leaves as text."""
    return _latest_line(hitting_feed, FD.HITTING_STATS, "get(items, 0)")


def parse_pitching_feed(pitching_feed: DataFrame) -> DataFrame:
    """Regular-season pitching line per (season, player_id), leaves as text."""
    return _latest_line(pitching_feed, FD.PITCHING_STATS, "get(items, 0)")


def main_fielding_split(lines: str) -> str:
    """The line with most games among those with a non-empty position code.

    Absent games count 0 and the earliest line wins ties; when none has a
    code the first is taken.  Runs as array functions inside the row, without
    exploding or shuffling.
    """
    ranked = (f"transform({lines}, (s, i) -> struct(coalesce(try_cast(s.fielding_games AS DOUBLE), 0D) AS g, -i AS first, "
              "(s.fielding_position IS NOT NULL AND s.fielding_position != '') AS coded, s AS stat))")
    return f"coalesce(array_max(filter({ranked}, r -> r.coded)).stat, get({lines}, 0))"


def parse_fielding_feed(fielding_feed: DataFrame) -> DataFrame:
    """Main fielding position line per (season, player_id), leaves as text."""
    return _latest_line(fielding_feed, FD.FIELDING_STATS, main_fielding_split("items"))


def _ts(t: _dt.datetime) -> str:
    return f"CAST('{t.isoformat(sep=' ')}' AS TIMESTAMP_NTZ)"


def load_metadata(load_time: _dt.datetime, source_text: str = SOURCE_TEXT) -> dict[str, str]:
    """The load time and provenance text stamped on every row of one load."""
    return {"LOADED_TIMESTAMP": _ts(load_time), "ADDITIONAL_DATA": sql_str(source_text)}


def assemble_roster_rows(teams: DataFrame, rosters: DataFrame, people: DataFrame, hitting: DataFrame,
                         pitching: DataFrame, fielding: DataFrame, load_time: _dt.datetime,
                         source_text: str = SOURCE_TEXT) -> DataFrame:
    """The 80-column raw rows for parsed feeds, as one load at ``load_time``.

    A roster entry needs an active team listing and a person response whose
    people list is found (biography) or absent (NULL biography); an empty or
    unreadable person response drops the entry, like a failed lookup.
    Missing stat lines leave the stat columns NULL.  All joins on
    (season, player_id) share one partitioning; the team listing joins last.
    """
    pp = people.where("people_state IN ('found', 'absent')")
    keys = ["season", "player_id"]
    rows = (rosters.drop("full_name")
            .join(pp, keys)
            .join(hitting, keys, "left")
            .join(pitching, keys, "left")
            .join(fielding, keys, "left")
            .join(teams, ["season", "team_id"]))
    named = {
        "STATUS": "status_code", "ACTIVE": "coalesce(active, false)",
        "ROOKIE_STATUS": "coalesce(rookie_status, false)",
        **load_metadata(load_time, source_text),
    }
    return rows.selectExpr(*[f"{named.get(c, c.lower())} AS {c}" for c in RAW_COLUMNS])


def assemble_from_feeds(feeds: dict[str, DataFrame], load_time: _dt.datetime) -> DataFrame:
    """:func:`assemble_roster_rows` over the six raw feed tables."""
    return assemble_roster_rows(
        parse_team_feed(feeds["team_feed"]), parse_roster_feed(feeds["roster_feed"]),
        parse_person_feed(feeds["person_feed"]), parse_hitting_feed(feeds["hitting_feed"]),
        parse_pitching_feed(feeds["pitching_feed"]), parse_fielding_feed(feeds["fielding_feed"]), load_time)


def loaded_batch_counts(raw: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Stored rows per (season, team_id) of the load stamped ``load_time``."""
    return (raw.where(f"LOADED_TIMESTAMP = {_ts(load_time)}")
            .groupBy("SEASON", "TEAM_ID").agg(F.expr("count(1) AS rows_loaded"))
            .selectExpr("SEASON AS season", "TEAM_ID AS team_id", "rows_loaded"))


def pending_batches(teams: DataFrame, roster_feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Team-season batches listed as active, with a roster response, and not yet stored."""
    listed = teams.select("season", "team_id").distinct()
    fetched = roster_feed.select("season", "team_id").distinct()
    stored = raw.selectExpr("SEASON AS season", "TEAM_ID AS team_id").distinct()
    return (listed.join(fetched, ["season", "team_id"], "left_semi")
            .join(stored, ["season", "team_id"], "left_anti"))


def of_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The raw rows of the (season, team_id) batches listed."""
    return rows.join(batches.selectExpr("season AS SEASON", "team_id AS TEAM_ID"), ["SEASON", "TEAM_ID"], "left_semi")


def unreadable_responses(feed_name: str, feed: DataFrame) -> DataFrame:
    """Responses of one feed that fail: ``malformed`` JSON or ``missing_payload``."""
    return (feed.selectExpr("*", f"CASE WHEN NOT {readable()} THEN 'malformed' "
                            f"WHEN {payload(FD.PAYLOAD_KEY[feed_name])} IS NULL THEN 'missing_payload' END AS reason")
            .where("reason IS NOT NULL"))
