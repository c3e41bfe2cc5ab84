"""Loads, player counts and percentiles against plain counts on made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from dugout.operators import rankings as RK
from dugout.streaming import load_sessions as LS
from tests.rows import LOAD, raw_df, raw_row


def test_loads_from_a_stream_that_stops(spark, scratch_dir):
    rng = random.Random(8)
    times = [LOAD + dt.timedelta(seconds=s) for s in [0, 300, 600, 901, 901.5, 5000, *(rng.randrange(20_000) for _ in range(60))]]
    rows = [raw_row(i, team_id=rng.randrange(3), season=rng.randrange(2021, 2023), LOADED_TIMESTAMP=t) for i, t in enumerate(times)]
    rng.shuffle(rows)
    want, last = [], None
    for r in sorted(rows, key=lambda r: r["LOADED_TIMESTAMP"]):
        now = r["LOADED_TIMESTAMP"]
        if last is None or now - last > dt.timedelta(seconds=300):
            want.append([now, now, 0, set()])
        want[-1][1], last = now, now
        want[-1][2] += 1
        want[-1][3].add((r["SEASON"], r["TEAM_ID"]))
    want = [(a, b, n, len(batches)) for a, b, n, batches in want]
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("raw", "snapshots", "checkpoint"))
    # the second half arrives after the first run has ended
    for some in (rows[:30], rows[30:]):
        raw_df(spark, some).write.mode("append").parquet(source)
        LS.start_load_sessions(spark, source, out, checkpoint, 300).awaitTermination()
    assert sorted(map(tuple, LS.latest_loads(spark, out, 300).collect())) == want
    assert sorted(map(tuple, LS.loads(LS.slot_counts(raw_df(spark, rows), 300), 300).collect())) == want


def test_players_over_ranges(spark):
    rng = random.Random(9)
    facts = [[(rng.randrange(40), team, season) for season in (2020, 2021, 2023) for team in (1, 2) for _ in range(n)] for n in (15, 8)]
    facts[1].append((99, 3, 2021))
    hitters, pitchers = (spark.createDataFrame(f + f[:3], "player_id long, team_id long, season int") for f in facts)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in RK.players_over_ranges(RK.player_sketches(hitters, pitchers)).collect()}
    want = {}
    for first in (2020, 2021, 2023):
        for last in (2020, 2021, 2023):
            for team in (None, 1, 2, 3):
                inside = [{p for p, t, s in f if first <= s <= last and team in (None, t)} for f in facts]
                if any(inside):
                    want[team, first, last] = (len(inside[0] | inside[1]), len(inside[0]), len(inside[1]))
    assert set(got) == set(want)
    for key, counts in want.items():
        assert got[key] == pytest.approx(counts, rel=0.02)


def test_percentiles(spark):
    hitting = [(1, 2020, True, .375, .4, .5, .9), (1, 2020, True, .375, .4, .5, .9), (2, 2020, True, .375, .2, .5, .7), (3, 2020, True, .25, None, .4, .8),
               (4, 2020, False, .9, .9, .9, .9), (5, 2021, True, .1, .1, .1, .1), (3, 2020, True, .5, None, .4, .8)]
    pitching = [(1, 2020, True, 3.0, 1.1), (2, 2020, True, 2.0, 1.1)]
    fielding = [(1, 2020, "P", True, .99, 2.0), (2, 2020, "P", True, .98, 3.0), (2, 2020, "C", True, .98, 3.0)]
    got = RK.qualified_percentiles(
        spark.createDataFrame(hitting, "player_id long, season int, is_qualified_hitter boolean, hitting_avg double, hitting_obp double, hitting_slg double, hitting_ops double"),
        spark.createDataFrame(pitching, "player_id long, season int, is_qualified_pitcher boolean, pitching_era double, pitching_whip double"),
        spark.createDataFrame(fielding, "player_id long, season int, position_code string, is_qualified_fielder boolean, fielding_percentage double, range_factor_per_game double"))
    found = defaultdict(dict)
    for r in got.collect():
        found[r.season, r.position_code, r.metric][r.player_id] = pytest.approx(r.percentile)
    assert found[2020, None, "hitting_avg"] == {1: 50, 2: 50, 3: 50}
    assert found[2020, None, "hitting_obp"] == {1: 75, 2: 25} and found[2021, None, "hitting_ops"] == {5: 50}
    assert found[2020, None, "pitching_era"] == {1: 25, 2: 75} and found[2020, None, "pitching_whip"] == {1: 50, 2: 50}
    assert found[2020, "P", "range_factor_per_game"] == {1: 25, 2: 75} and found[2020, "C", "fielding_percentage"] == {2: 50}
