"""Parsing of landed feed responses and assembly into raw rows.

Every response body here is made up for the tests; some are deliberately cut off.
"""

import datetime as dt
import json
import os

from dugout.operators import ingest as IN
from dugout.sources import feeds as FD
from dugout.sources.raw import RAW_COLUMNS

T0 = dt.datetime(2024, 3, 1)


def feed(spark, name, rows):
    return spark.createDataFrame(rows, FD.feed_schema(name))


def test_team_feed_keeps_active_top_level_clubs(spark):
    body = json.dumps({"teams": [
        {"id": 10, "name": "Alpha", "active": True, "sport": {"id": 1}},
        {"id": 11, "name": "Beta", "active": False, "sport": {"id": 1}},
        {"id": 12, "name": "Gamma Juniors", "active": True, "sport": {"id": 16}},
        {"id": None, "name": "Nobody", "active": True, "sport": {"id": 1}},
        {"id": 10, "name": "ALPHA", "active": True, "sport": {"id": 1}},
    ]})
    rows = [(1, 2022, T0, body), (2, 2022, T0, body), (3, 2022, T0, '{"teams": [{"id": 1')]
    got = sorted(tuple(r) for r in IN.parse_team_feed(feed(spark, "team_feed", rows)).collect())
    assert got == [(2022, 10, "ALPHA"), (2022, 10, "Alpha")]


def test_roster_feed_latest_response_and_first_element(spark):
    def body(jersey):
        return json.dumps({"roster": [
            {"person": {"id": 7, "fullName": "Sam Doe"}, "jerseyNumber": jersey,
             "position": {"code": "SS", "name": "Shortstop", "type": "Infielder", "abbreviation": "SS"},
             "status": {"code": "A"}},
            {"person": {"id": 7, "fullName": "Sam Doe"}, "jerseyNumber": "99"},
            {"person": {"id": None}}]})
    rows = [(1, 2022, 10, T0, body("1")), (2, 2022, 10, T0 + dt.timedelta(days=1), body("2")),
            (3, 2022, 11, T0, '{"message": "error"}'), (4, 2022, 12, T0, '{"roster": []}')]
    got = IN.parse_roster_feed(feed(spark, "roster_feed", rows)).collect()
    assert len(got) == 1
    assert (got[0].player_id, got[0].jersey_number, got[0].position_code, got[0].status_code) == (7, "2", "SS", "A")


def test_person_feed_states(spark):
    found = json.dumps({"people": [{"id": 1, "fullName": "Ann Lee", "birthDate": "1990-02-30", "weight": 190,
                                    "currentAge": 30, "active": None, "batSide": {"code": "L"}}]})
    rows = [(1, 2022, 1, T0, found), (2, 2022, 2, T0, '{"people": []}'), (3, 2022, 3, T0, "{}"),
            (4, 2022, 4, T0, '{"people": [{"id": 4'), (5, 2022, 4, T0 - dt.timedelta(days=1), found)]
    got = {r.player_id: r for r in IN.parse_person_feed(feed(spark, "person_feed", rows)).collect()}
    assert {k: v.people_state for k, v in got.items()} == {1: "found", 2: "empty", 3: "absent", 4: "malformed"}
    p = got[1]
    assert (p.full_name, p.weight, p.current_age, p.bats, p.birth_date, p.active, p.rookie_status) == \
        ("Ann Lee", "190", 30, "L", None, False, False)
    assert got[3].active is None


def test_stat_lines_as_text(spark):
    line = {"stats": [{"splits": [{"stat": {"atBats": 12, "avg": ".250", "gamesPlayed": 12.0, "runs": None}}]}]}
    rows = [(1, 2022, 1, T0, json.dumps(line)), (2, 2022, 2, T0, '{"stats": []}'), (3, 2022, 3, T0, '{"stats": [{')]
    got = {r.player_id: r for r in IN.parse_hitting_feed(feed(spark, "hitting_feed", rows)).collect()}
    assert (got[1].hitting_ab, got[1].hitting_avg, got[1].hitting_games, got[1].hitting_runs) == ("12", ".250", "12.0", None)
    assert got[2].hitting_ab is None and got[3].hitting_ab is None


def test_fielding_main_position(spark):
    def split(code, games):
        stat = {"games": games, "putOuts": games * 2}
        if code is not None:
            stat["position"] = {"code": code}
        return {"stat": stat}
    cases = {
        1: [split("LF", 1), split("CF", 5), split("RF", 5)],   # most games, earliest on ties
        2: [split(None, 9), split("", 8), split("1B", 2)],     # only coded splits compete
        3: [split(None, 3), split(None, 4)],                   # none coded: the first split
        4: [{"stat": {"position": {"code": "C"}}}, split("P", 0)],  # absent games count 0
    }
    rows = [(i, 2022, pid, T0, json.dumps({"stats": [{"splits": s}]})) for i, (pid, s) in enumerate(cases.items())]
    got = {r.player_id: r for r in IN.parse_fielding_feed(feed(spark, "fielding_feed", rows)).collect()}
    assert (got[1].fielding_position, got[1].fielding_games) == ("CF", "5")
    assert (got[2].fielding_position, got[2].fielding_games) == ("1B", "2")
    assert (got[3].fielding_position, got[3].fielding_games) == (None, "3")
    assert got[4].fielding_position == "C"


def test_unreadable_responses(spark):
    rows = [(1, 2022, 1, T0, '{"people": [}'), (2, 2022, 2, T0, "{}"), (3, 2022, 3, T0, '{"people": null}'),
            (4, 2022, 4, T0, '{"people": []}'), (5, 2022, 5, T0, '[1, 2]')]
    got = {r.response_id: r.reason for r in IN.unreadable_responses("person_feed", feed(spark, "person_feed", rows)).collect()}
    assert got == {1: "malformed", 2: "missing_payload", 3: "missing_payload", 5: "missing_payload"}


def test_assembly_joins_and_drops(spark):
    teams = json.dumps({"teams": [{"id": 10, "name": "Alpha", "active": True, "sport": {"id": 1}}]})
    roster = json.dumps({"roster": [{"person": {"id": p, "fullName": f"P{p}"}, "jerseyNumber": str(p),
                                     "position": {"code": "P"}, "status": {"code": "A"}} for p in (1, 2, 3, 4)]})
    people = {1: json.dumps({"people": [{"id": 1, "fullName": "One", "active": True}]}),
              2: "{}", 3: '{"people": []}', 4: '{"people": [{"id"'}
    pitching = json.dumps({"stats": [{"splits": [{"stat": {"inningsPitched": "10.1", "wins": 1}}]}]})
    feeds = {
        "team_feed": feed(spark, "team_feed", [(1, 2022, T0, teams)]),
        "roster_feed": feed(spark, "roster_feed", [(1, 2022, 10, T0, roster), (2, 2022, 99, T0, roster)]),
        "person_feed": feed(spark, "person_feed", [(i, 2022, p, T0, b) for i, (p, b) in enumerate(people.items())]),
        "hitting_feed": feed(spark, "hitting_feed", []),
        "pitching_feed": feed(spark, "pitching_feed", [(1, 2022, 1, T0, pitching)]),
        "fielding_feed": feed(spark, "fielding_feed", []),
    }
    rows = {r.PLAYER_ID: r for r in IN.assemble_from_feeds(feeds, dt.datetime(2025, 1, 1)).collect()}
    assert sorted(rows) == [1, 2]                      # empty and unreadable person responses drop the entry
    assert list(rows[1].asDict()) == RAW_COLUMNS
    assert (rows[1].FULL_NAME, rows[1].ACTIVE, rows[1].PITCHING_IP, rows[1].TEAM_NAME) == ("One", True, "10.1", "Alpha")
    assert (rows[2].FULL_NAME, rows[2].ACTIVE, rows[2].ROOKIE_STATUS) == (None, False, False)


def _feeds_from_rows(spark, raw):
    """Made-up landed responses, as a stats feed would send them for the given raw rows."""
    from pyspark.sql import functions as F

    r = raw.alias("r")
    t0 = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    rid = F.monotonically_increasing_id()
    teams = (r.groupBy("SEASON").agg(F.collect_list(F.struct(
        F.col("TEAM_ID").alias("id"), F.col("TEAM_NAME").alias("name"), F.lit(True).alias("active"),
        F.struct(F.lit(1).alias("id")).alias("sport"))).alias("teams"))
        .select(rid.alias("response_id"), F.col("SEASON").alias("season"), t0.alias("fetched_at"),
                F.to_json(F.struct("teams")).alias("body")))
    roster = (r.groupBy("SEASON", "TEAM_ID").agg(F.collect_list(F.struct(
        F.struct(F.col("PLAYER_ID").alias("id"), F.col("FULL_NAME").alias("fullName")).alias("person"),
        F.col("JERSEY_NUMBER").alias("jerseyNumber"),
        F.struct(F.col("POSITION_CODE").alias("code"), F.col("POSITION_NAME").alias("name"),
                 F.col("POSITION_TYPE").alias("type"), F.col("POSITION_ABBREVIATION").alias("abbreviation")).alias("position"),
        F.struct(F.col("STATUS").alias("code")).alias("status"))).alias("roster"))
        .select(rid.alias("response_id"), F.col("SEASON").alias("season"), F.col("TEAM_ID").alias("team_id"),
                t0.alias("fetched_at"), F.to_json(F.struct("roster")).alias("body")))
    one = r.dropDuplicates(["SEASON", "PLAYER_ID"])
    person = F.struct(
        F.col("PLAYER_ID").alias("id"), F.col("FULL_NAME").alias("fullName"), F.col("FIRST_NAME").alias("firstName"),
        F.col("LAST_NAME").alias("lastName"), F.col("PRIMARY_NUMBER").alias("primaryNumber"),
        F.col("BIRTH_DATE").cast("string").alias("birthDate"), F.col("CURRENT_AGE").alias("currentAge"),
        F.col("BIRTH_CITY").alias("birthCity"), F.col("BIRTH_STATE_PROVINCE").alias("birthStateProvince"),
        F.col("BIRTH_COUNTRY").alias("birthCountry"), F.col("HEIGHT").alias("height"),
        F.col("WEIGHT").cast("int").alias("weight"), F.col("ACTIVE").alias("active"),
        F.struct(F.col("PRIMARY_POSITION_CODE").alias("code"), F.col("PRIMARY_POSITION_NAME").alias("name"),
                 F.col("PRIMARY_POSITION_TYPE").alias("type"),
                 F.col("PRIMARY_POSITION_ABBREVIATION").alias("abbreviation")).alias("primaryPosition"),
        F.struct(F.col("BATS").alias("code")).alias("batSide"), F.struct(F.col("THROWS").alias("code")).alias("pitchHand"),
        F.col("DEBUT_DATE").cast("string").alias("mlbDebutDate"), F.col("SERVICE_TIME").alias("serviceTime"),
        F.col("ROOKIE_STATUS").alias("rookieStatus"))
    keys = [rid.alias("response_id"), F.col("SEASON").alias("season"), F.col("PLAYER_ID").alias("player_id"),
            t0.alias("fetched_at")]
    people = one.select(*keys, F.to_json(F.struct(F.array(person).alias("people"))).alias("body"))

    def stats(columns, present):
        stat = F.struct(*[F.col(src).alias(dst) for dst, src in columns])
        line = F.struct(F.array(F.struct(F.array(F.struct(stat.alias("stat"))).alias("splits"))).alias("stats"))
        return one.select(*keys, F.when(F.col(present).isNotNull(), F.to_json(line))
                          .otherwise(F.lit('{"stats": []}')).alias("body"))

    hitting = stats([(path.removeprefix("stat."), name.upper()) for name, path in FD.HITTING_STATS.items()], "HITTING_AB")
    pitching = stats([(path.removeprefix("stat."), name.upper()) for name, path in FD.PITCHING_STATS.items()], "PITCHING_IP")
    fielding_cols = [(path.removeprefix("stat."), name.upper()) for name, path in FD.FIELDING_STATS.items() if path != "stat.position.code"]
    fstat = F.struct(F.struct(F.col("FIELDING_POSITION").alias("code")).alias("position"),
                     *[F.col(src).alias(dst) for dst, src in fielding_cols])
    fline = F.struct(F.array(F.struct(F.array(F.struct(fstat.alias("stat"))).alias("splits"))).alias("stats"))
    fielding = one.select(*keys, F.when(F.col("FIELDING_GAMES").isNotNull(), F.to_json(fline))
                          .otherwise(F.lit('{"stats": []}')).alias("body"))
    return {"team_feed": teams, "roster_feed": roster, "person_feed": people, "hitting_feed": hitting,
            "pitching_feed": pitching, "fielding_feed": fielding}


def test_rows_round_trip_through_feed_bodies(spark):
    from tests.rows import hitter, pitcher, raw_df, raw_row

    bio = dict(FIRST_NAME="José", LAST_NAME="O'Neil-Smith", PRIMARY_NUMBER="7", BIRTH_DATE=dt.date(1990, 5, 6),
               CURRENT_AGE=34, BIRTH_CITY="Port Alder", BIRTH_STATE_PROVINCE=None, BIRTH_COUNTRY="USA",
               HEIGHT="6' 2\"", WEIGHT="201", ACTIVE=True, PRIMARY_POSITION_CODE="9", PRIMARY_POSITION_NAME="Outfielder",
               PRIMARY_POSITION_TYPE="Outfielder", PRIMARY_POSITION_ABBREVIATION="RF", BATS="L", THROWS="R",
               DEBUT_DATE=dt.date(2012, 4, 1), SERVICE_TIME="5.100", ROOKIE_STATUS=False, JERSEY_NUMBER="7",
               POSITION_TYPE="Outfielder", POSITION_ABBREVIATION="RF", STATUS="A")
    traded = dict(bio, FULL_NAME="Traded Player")
    rows = [
        hitter(1, team_id=10, **bio, FIELDING_POSITION="RF", FIELDING_GAMES="120", FIELDING_INNINGS="1000.1",
               FIELDING_FIELDINGPERCENTAGE=".990"),
        hitter(2, team_id=10, **traded), hitter(2, team_id=11, **traded),      # same line on two rosters
        pitcher(3, team_id=11, **dict(bio, ACTIVE=False, FULL_NAME="Arm")),
        raw_row(4, team_id=11, **dict(bio, FULL_NAME="Bench Only")),          # no stat line at all
    ]
    raw = raw_df(spark, rows)
    feeds = _feeds_from_rows(spark, raw)
    back = IN.assemble_from_feeds(feeds, dt.datetime(2025, 1, 1))
    ignore = {"LOADED_TIMESTAMP", "ADDITIONAL_DATA"}
    cols = [c for c in RAW_COLUMNS if c not in ignore]
    want = sorted(map(tuple, raw.select(*cols).collect()), key=repr)
    got = sorted(map(tuple, back.select(*cols).collect()), key=repr)
    assert got == want


def _python_reason(body, key):
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict) or doc.get(key) is None:
        return "missing_payload"
    return None


def test_cut_off_bodies_are_classified_like_a_strict_parser(spark, data_root):
    import os
    import random

    rng = random.Random(7)
    for name in ("person_feed", "fielding_feed", "roster_feed"):
        src = FD.read_feed(spark, os.path.join(data_root, "sf0.001", f"{name}.parquet"), name)
        bodies = [r.body for r in src.select("body").limit(20).collect()]
        cases = []
        for b in bodies:
            cases.append(b)
            cases += [b[:rng.randrange(0, len(b))] for _ in range(3)]   # deliberately cut-off copies
        df = spark.createDataFrame([(i, 2022, 1, T0, b) for i, b in enumerate(cases)], FD.feed_schema(name))
        got = {r.response_id: r.reason for r in IN.unreadable_responses(name, df).collect()}
        want = {i: _python_reason(b, FD.PAYLOAD_KEY[name]) for i, b in enumerate(cases)}
        assert {i: got.get(i) for i in want} == want, name


# bodies below are made up for the tests

def test_odd_fields_spoil_nothing_beside_them(spark):
    teams = ('{"teams": [5, null, "x", {"id": 7, "name": ["a"], "active": true, "sport": {"id": 1}},'
             ' {"id": 8, "name": "B", "active": true, "sport": 1}, {"id": 9, "name": "C", "active": true, "sport": {"id": 1}}]}')
    got = IN.parse_team_feed(spark.createDataFrame([(1, 2024, None, teams)], FD.feed_schema("team_feed"))).collect()
    assert sorted((r.team_id, r.team_name) for r in got) == [(7, '["a"]'), (9, "C")]
    bodies = ['{"people": [{"fullName": "A B", "batSide": "R", "pitchHand": {"code": "L"}}]}', "null", '{"people": [3]}',
              '{"people": []} x', '{"people": {}}', '{"people": []}]']
    people = spark.createDataFrame([(i, 2024, i, None, b) for i, b in enumerate(bodies)], FD.feed_schema("person_feed"))
    got = {r.player_id: r for r in IN.parse_person_feed(people).collect()}
    assert [got[i].people_state for i in range(6)] == ["found", "absent", "found", "malformed", "absent", "malformed"]
    assert (got[0].full_name, got[0].bats, got[0].throws) == ("A B", None, "L")
    reasons = {r.response_id: r.reason for r in IN.unreadable_responses("person_feed", people).collect()}
    assert reasons == {1: "missing_payload", 3: "malformed", 4: "missing_payload", 5: "malformed"}


def test_single_quotes_are_no_json(spark):
    bodies = ["{'teams': []}", '{"teams": [{"id": 3, "name": "O\'Neil\'s", "active": true, "sport": {"id": 1}}]}', '{"teams": [], "teams": []}',
              "{'teams': [{'id': 4, 'name': 'B', 'active': true, 'sport': {'id': 1}}]}"]
    feed = spark.createDataFrame([(i, 2024, None, b) for i, b in enumerate(bodies)], FD.feed_schema("team_feed"))
    assert {r.response_id: r.reason for r in IN.unreadable_responses("team_feed", feed).collect()} == {0: "malformed", 3: "malformed"}
    assert [(r.team_id, r.team_name) for r in IN.parse_team_feed(feed).collect()] == [(3, "O'Neil's")]


def test_stats_of_a_body_with_trailing_text_are_unknown(spark):
    body = '{"stats": [{"splits": [{"stat": {"hits": 3, "avg": ".300", "runs": {"a": 1}}}]}]}'
    feed = spark.createDataFrame([(1, 2024, 1, None, body), (2, 2024, 2, None, body + "}")], FD.feed_schema("hitting_feed"))
    got = {r.player_id: (r.hitting_hits, r.hitting_avg, r.hitting_runs) for r in IN.parse_hitting_feed(feed).collect()}
    assert got == {1: ("3", ".300", '{"a":1}'), 2: (None, None, None)}


def test_resume_loads_what_is_missing_once(spark, data_root):
    from dugout.plans import jobs
    todo = jobs.resume_ingest(spark, os.path.join(data_root, "sf0.001"))
    folder = os.path.dirname(todo.inputFiles()[0].removeprefix("file://")).removesuffix("/pending_batches")
    loaded = spark.read.parquet(f"{folder}/roster_loads").selectExpr("SEASON AS season", "TEAM_ID AS team_id").distinct()
    assert todo.count() > 0 and loaded.join(todo, ["season", "team_id"], "left_anti").isEmpty()
