"""Queries without reference SQL, checked against plain-Python computations over their inputs."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dugout.config import ModelConfig
from dugout.operators import dashboard as DB
from dugout.operators import dimensions as D
from dugout.operators import reports as R
from dugout.plans import jobs
from dugout.plans.graph import ModelGraph

CFG = ModelConfig(as_of=dt.date(2024, 10, 1), built_at=dt.datetime(2024, 10, 1))


@pytest.fixture(scope="module")
def g(spark, data_root):
    return ModelGraph(jobs.raw_table(spark, os.path.join(data_root, "sf0.01")), CFG)


def _best(rows, value, eligible, highest):
    best = defaultdict(lambda: None)
    for r in rows:
        v = r[value]
        if v is None or not eligible(r):
            continue
        cur = best[r["season"]]
        if cur is None or (v > cur if highest else v < cur):
            best[r["season"]] = v
    return best


def test_leaders(g):
    facts = {"hitting": [r.asDict() for r in g.hitting_fact.collect()],
             "pitching": [r.asDict() for r in g.pitching_fact.collect()]}
    tables = {"hitting": {r.season: r.asDict() for r in R.hitting_leaders(g.hitting_fact).collect()},
              "pitching": {r.season: r.asDict() for r in R.pitching_leaders(g.pitching_fact).collect()}}
    cats = {"hitting": [("batting_avg", "hitting_avg", True, True), ("home_run", "hitting_hr", False, True),
                        ("rbi", "hitting_rbi", False, True), ("stolen_base", "hitting_sb", False, True),
                        ("ops", "hitting_ops", True, True), ("woba", "woba", True, True)],
            "pitching": [("era", "pitching_era", True, False), ("whip", "pitching_whip", True, False),
                         ("fip", "fip", True, False), ("wins", "pitching_wins", False, True),
                         ("saves", "pitching_sv", False, True), ("strikeout", "pitching_so", False, True)]}
    flag = {"hitting": "is_qualified_hitter", "pitching": "is_qualified_pitcher"}
    for side, rows in facts.items():
        assert set(tables[side]) == {r["season"] for r in rows}
        for cat, col, qual, hi in cats[side]:
            best = _best(rows, col, (lambda r, s=side: r[flag[s]]) if qual else (lambda r: True), hi)
            for season, out in tables[side].items():
                assert out[f"{cat}_value"] == best[season], (cat, season)
                if best[season] is not None:
                    holders = {r["player_name"] for r in rows if r["season"] == season and r[col] == best[season]
                               and (not qual or r[flag[side]])}
                    assert out[f"{cat}_leader"] in holders


def _round(x, digits):
    return None if x is None else float(Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_league_overview(g):
    rep = g.team_season_report.collect()
    by = defaultdict(list)
    for r in rep:
        by[r.season].append(r)
    got = DB.league_overview(g.team_season_report).collect()
    assert [r.season for r in got] == sorted(by, reverse=True)
    for r in got:
        rows = by[r.season]
        eras = [x.team_era for x in rows if x.team_era is not None]
        runs = sum(x.team_runs_scored for x in rows) / len(rows)
        assert r.total_teams == len({x.team_id for x in rows})
        assert r.best_record == max(x.team_wins for x in rows)
        # the exact rounding of the mean depends only on its double value; sums may differ in the last bit
        assert r.avg_runs_per_team == pytest.approx(_round(runs, 1), abs=1e-9)
        assert r.avg_team_era == pytest.approx(_round(sum(eras) / len(eras), 2), abs=1e-9)


def test_approximate_player_count_within_two_percent(g):
    exact = {r.season: r for r in DB.player_overview(g.player_season_report).collect()}
    approx = DB.approx_player_overview(g.player_season_report).collect()
    for r in approx:
        e = exact[r.season]
        assert abs(r.total_players_estimate - e.total_players) <= 0.02 * e.total_players
        assert (r.qualified_hitters, r.qualified_pitchers) == (e.qualified_hitters, e.qualified_pitchers)


def test_latest_player_record_and_team_latest_name(g):
    stg = [r for r in g.stage_rosters.select("player_id", "team_id", "team_name", "season", "loaded_timestamp",
                                             "full_name").collect()]
    latest = {}
    for r in stg:
        if r.player_id is not None:
            k = (r.season, r.loaded_timestamp)
            if r.player_id not in latest or k > latest[r.player_id]:
                latest[r.player_id] = k
    got = D.latest_player_record(g.stage_rosters).collect()
    assert {r.player_id: (r.latest_season, r.loaded_timestamp) for r in got} == latest
    for r in got:
        assert any(x.player_id == r.player_id and (x.season, x.loaded_timestamp) == latest[r.player_id]
                   and x.team_id == r.team_id and x.full_name == r.full_name for x in stg)
    team_latest = {}
    for r in stg:
        if r.team_id is not None:
            k = (r.season, r.loaded_timestamp)
            if r.team_id not in team_latest or k > team_latest[r.team_id][0]:
                team_latest[r.team_id] = (k, set())
            if k == team_latest[r.team_id][0]:
                team_latest[r.team_id][1].add(r.team_name)
    for r in D.team_dimension_latest_name(g.stage_rosters).collect():
        assert r.team_name in team_latest[r.team_id][1]


@pytest.mark.parametrize("season", [2020, 2022, 2024])
def test_top_k_reports(g, season):
    rep = [r for r in g.player_season_report.collect() if r.season == season]
    hitters = sorted((r.hitting_ops for r in rep if r.is_qualified_hitter),
                     key=lambda v: (v is None, -(v or 0)))
    got = [r.hitting_ops for r in DB.top_hitters_by_ops(g.player_season_report, season, 10).collect()]
    assert got == hitters[:10]
    pitchers = sorted((r.era_plus for r in rep if r.is_qualified_pitcher), key=lambda v: (v is None, -(v or 0)))
    got = [r.era_plus for r in DB.top_pitchers_by_era_plus(g.player_season_report, season, 10).collect()]
    assert got == pitchers[:10]
