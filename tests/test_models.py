"""Model semantics on small hand-built raw rows (all values made up)."""

import datetime as dt

import pytest

from dugout.config import ModelConfig
from dugout.operators import dimensions as D
from dugout.operators import reports as R
from dugout.plans.graph import ModelGraph
from tests.rows import LOAD, hitter, pitcher, raw_df, raw_row

CFG = ModelConfig(as_of=dt.date(2024, 10, 1), built_at=dt.datetime(2024, 10, 1))


def graph(spark, rows):
    return ModelGraph(raw_df(spark, rows), CFG)


def test_staging_keeps_rows_and_types(spark):
    rows = [raw_row(1, HITTING_AVG=".275", HITTING_GAMES="12.0", HITTING_AB=""),
            raw_row(1, HITTING_AVG="-.--", HITTING_OBP=".---")]
    stg = graph(spark, rows).stage_rosters
    assert len(stg.columns) == 69
    got = stg.select("hitting_avg", "hitting_obp", "hitting_games", "hitting_ab").collect()
    assert (got[0].hitting_avg, got[0].hitting_games, got[0].hitting_ab) == (0.275, 12, None)
    assert (got[1].hitting_avg, got[1].hitting_obp) == (None, None)


def test_hitting_filter_and_qualification(spark):
    rows = [
        raw_row(1, HITTING_AB="0", HITTING_GAMES="3"),            # kept
        raw_row(2, HITTING_AB="0", HITTING_GAMES="0"),            # dropped
        raw_row(3, HITTING_AB=None, HITTING_GAMES="3"),           # dropped
        hitter(4, ab=440, bb=56, hbp=5),                          # PA 501
        hitter(5, ab=440, bb=57, hbp=5),                          # PA 502
        hitter(6, ab=500, hbp=None),                              # NULL PA
    ]
    h = {r.player_id: r for r in graph(spark, rows).hitting_seasons.collect()}
    assert sorted(h) == [1, 4, 5, 6]
    assert h[4].hitting_pa == 501 and not h[4].is_qualified_hitter
    assert h[5].hitting_pa == 502 and h[5].is_qualified_hitter
    assert h[6].hitting_pa is None and h[6].is_qualified_hitter is False
    assert (h[5].hitting_singles, h[5].hitting_tb) == (90, 265)


def test_pitching_roles_and_innings(spark):
    rows = [
        pitcher(1, g=10, gs=5, sv=9, ip="161.2"),
        pitcher(2, g=10, gs=4, sv=3, ip="162.0"),
        pitcher(3, g=0, gs=0, sv=0, ip="5.0"),
        pitcher(4, g=0, gs=0, sv=0, ip="0.0"),      # dropped: no innings, no games
    ]
    p = {r.player_id: r for r in graph(spark, rows).pitching_seasons.collect()}
    assert sorted(p) == [1, 2, 3]
    assert (p[1].pitcher_role, p[2].pitcher_role, p[3].pitcher_role) == ("Starter", "Closer", "Reliever")
    assert (p[1].is_qualified_pitcher, p[2].is_qualified_pitcher) == (False, True)


def test_fielding_qualification_and_unknown_code(spark):
    rows = [raw_row(1, FIELDING_POSITION="SS", FIELDING_GAMES="80", FIELDING_PUTOUTS="1", FIELDING_ASSISTS="2",
                    FIELDING_ERRORS="3", POSITION_CODE="SS", POSITION_NAME="Shortstop"),
            raw_row(2, FIELDING_POSITION="6", FIELDING_GAMES="81", POSITION_CODE="SS", POSITION_NAME="Shortstop")]
    g = graph(spark, rows)
    f = {r.player_id: r for r in g.fielding_seasons.collect()}
    assert (f[1].is_qualified_fielder, f[2].is_qualified_fielder) == (False, True)
    assert f[1].fielding_chances == 6 and f[2].fielding_chances is None
    assert (f[1].position_type, f[2].position_type) == ("Infield", "Unknown")
    pos = {r.position_code: r for r in g.position_dimension.collect()}
    assert (pos["6"].position_name, pos["6"].position_group, pos["6"].position_sort_order) == ("6", "Other", 99)
    assert [r.position_code for r in D.fielding_only_positions(g.stage_rosters).collect()] == ["6"]


def test_renamed_team_fans_out(spark):
    rows = [hitter(1, team_id=10, season=2023, TEAM_NAME="Old Name"),
            hitter(2, team_id=10, season=2024, TEAM_NAME="New Name"),
            pitcher(1, team_id=10, season=2023, TEAM_NAME="Old Name")]
    g = graph(spark, rows)
    teams = g.team_dimension.collect()
    assert len(teams) == 2 and {(t.first_season_in_data, t.last_season_in_data) for t in teams} == {(2023, 2024)}
    assert g.hitting_fact.count() == 4          # 2 hitting rows x 2 names
    two_way = g.player_season_report.where("player_id = 1").collect()
    assert len(two_way) == 4 and {r.player_type for r in two_way} == {"Two-Way Player"}
    latest = D.team_dimension_latest_name(g.stage_rosters).collect()
    assert [(t.team_id, t.team_name) for t in latest] == [(10, "New Name")]


def test_primary_skill_three_valued_logic(spark):
    rows = [hitter(1, ab=600), pitcher(2, ip="200.0"), hitter(3, ab=600), pitcher(3, ip="200.0")]
    g = graph(spark, rows)
    rep = {r.player_id: r for r in g.player_season_report.collect()}
    assert (rep[1].player_type, rep[1].primary_skill) == ("Position Player", "Bench/Utility")
    assert (rep[2].player_type, rep[2].primary_skill) == ("Pitcher", "Bench/Utility")
    assert (rep[3].player_type, rep[3].primary_skill) == ("Two-Way Player", "Two-Way")
    alt = {r.player_id: r.primary_skill
           for r in R.player_season_report_null_as_false(g.hitting_fact, g.pitching_fact).collect()}
    assert alt == {1: "Hitter", 2: "Pitcher", 3: "Two-Way"}


def test_season_without_qualifiers_keeps_rows(spark):
    rows = [hitter(1, season=2020, ab=100), pitcher(2, season=2020, ip="50.0")]
    g = graph(spark, rows)
    hf = g.hitting_fact.first()
    assert hf.ops_plus is None and hf.woba is not None
    lead = g.league_leaders.first()
    assert lead.batting_avg_leader is None and lead.batting_avg_value is None
    assert lead.home_run_leader == "Player 1" and lead.home_run_value == 25
    assert lead.era_value is None and lead.wins_value == 15


def test_team_season_with_hitters_only_is_absent(spark):
    rows = [hitter(1, team_id=10), pitcher(2, team_id=10), hitter(3, team_id=11)]
    g = graph(spark, rows)
    assert [r.team_id for r in g.team_season_report.collect()] == [10]


def test_team_sums_equal_fact_sums(spark):
    rows = [hitter(i, team_id=10 + i % 2) for i in range(1, 9)] + [pitcher(i, team_id=10 + i % 2) for i in range(1, 5)]
    g = graph(spark, rows)
    fact_runs = g.hitting_fact.groupBy().sum("hitting_runs").first()[0]
    team_runs = g.team_hitting_summary.groupBy().sum("team_runs_scored").first()[0]
    assert fact_runs == team_runs
    rep = g.team_season_report.collect()
    assert all(r.run_differential == r.team_runs_scored - r.team_runs_allowed for r in rep)


def test_player_dimension_latest_biography_and_status(spark):
    rows = [raw_row(1, season=2021, FIRST_NAME="Old", WEIGHT="200"),
            raw_row(1, season=2023, FIRST_NAME="Mid", WEIGHT="205.0", LOADED_TIMESTAMP=LOAD),
            raw_row(1, season=2023, team_id=11, FIRST_NAME="New", WEIGHT="210",
                    LOADED_TIMESTAMP=LOAD + dt.timedelta(days=1)),
            raw_row(2, season=2020, FIRST_NAME="Gone")]
    pd_ = {r.player_id: r for r in graph(spark, rows).player_dimension.collect()}
    assert (pd_[1].first_name, pd_[1].weight, pd_[1].seasons_played, pd_[1].teams_played_for) == ("New", 210, 2, 2)
    assert (pd_[1].player_status, pd_[2].player_status) == ("Active", "Retired")
    latest = {r.player_id: r for r in D.latest_player_record(graph(spark, rows).stage_rosters).collect()}
    assert (latest[1].latest_season, latest[1].team_id) == (2023, 11)


def test_season_dimension(spark):
    rows = [raw_row(1, season=2023), raw_row(1, season=2024), raw_row(1, season=2025)]
    s = {r.season: r for r in graph(spark, rows).season_dimension.collect()}
    assert [s[y].season_status for y in (2023, 2024, 2025)] == ["Completed", "Current", "Future"]
    assert s[2024].season_name == "MLB 2024 Season" and s[2024].decade == 2020


def _rounded(row):
    # means of doubles depend on summation order in their last bits
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("parts", [1, 5])
def test_results_do_not_depend_on_partitioning(spark, parts):
    rows = [hitter(i, team_id=10 + i % 3) for i in range(1, 13)] + [pitcher(i, team_id=10 + i % 3) for i in range(6, 12)]
    base = raw_df(spark, rows)
    g1 = ModelGraph(base, CFG)
    g2 = ModelGraph(base.repartition(parts), CFG)
    for m in ("team_season_report", "league_leaders", "player_season_report"):
        a = sorted(map(_rounded, g1.model(m).drop("dbt_created_at", "dbt_updated_at").collect()), key=repr)
        b = sorted(map(_rounded, g2.model(m).drop("dbt_created_at", "dbt_updated_at").collect()), key=repr)
        assert a == b
