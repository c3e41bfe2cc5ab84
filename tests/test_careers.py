"""Career views against a brute-force computation in plain Python (rows made up for the tests)."""

import datetime as dt

from dugout.config import ModelConfig
from dugout.operators import careers as CA
from dugout.plans.graph import ModelGraph
from tests.rows import LOAD, hitter, pitcher, raw_df

CFG = ModelConfig(as_of=dt.date(2024, 10, 1), built_at=dt.datetime(2024, 10, 1))


def test_career_counts_each_season_once(spark):
    later = LOAD + dt.timedelta(days=30)
    rows = [
        hitter(1, team_id=10, season=2021, ab=400, h=100, hr=10),
        hitter(1, team_id=11, season=2021, ab=400, h=100, hr=10),            # traded: same line twice
        hitter(1, team_id=11, season=2022, ab=300, h=60, hr=5),
        hitter(1, team_id=11, season=2022, ab=310, h=62, hr=6, LOADED_TIMESTAMP=later),  # reload wins
        hitter(2, season=2022, ab=0, g=3),
        pitcher(3),                                                           # no hitting line
    ]
    g = ModelGraph(raw_df(spark, rows), CFG)
    got = {r.player_id: r for r in CA.player_career_hitting(g.stage_rosters, g.player_dimension).collect()}
    assert sorted(got) == [1, 2]
    one = got[1]
    assert (one.seasons, one.at_bats, one.hits, one.home_runs) == (2, 710, 162, 16)
    assert one.career_avg == 162 / 710
    assert one.plate_appearances == (400 + 60 + 5) + (310 + 60 + 5)
    assert got[2].career_avg is None


def test_missing_counts_keep_rates_in_range(spark):
    rows = [hitter(1, season=2021, ab=100, h=40, bb=50, hbp=None), hitter(1, season=2022, ab=10, h=4, bb=1, hbp=1),
            hitter(1, season=2023, ab=90, h=None, bb=5, hbp=0)]
    g = ModelGraph(raw_df(spark, rows), CFG)
    one = CA.player_career_hitting(g.stage_rosters, g.player_dimension).first()
    assert one.plate_appearances == one.at_bats + one.walks + one.hit_by_pitch == 200 + 56 + 1
    assert one.career_obp == (40 + 50 + 4 + 1 + 1) / (100 + 50 + 10 + 1 + 1)
    assert one.career_avg == 44 / 110


def test_ops_trend(spark):
    rows = [hitter(1, season=2020, ops=".700"), hitter(1, season=2022, ops=".800"), hitter(1, season=2023, ops=".750")]
    g = ModelGraph(raw_df(spark, rows), CFG)
    got = [(r.season, r.previous_season, round(r.ops_change, 3) if r.ops_change is not None else None)
           for r in CA.player_ops_trend(g.stage_rosters).orderBy("season").collect()]
    assert got == [(2020, None, None), (2022, 2020, 0.1), (2023, 2022, -0.05)]


def test_career_pitching_sums_innings_as_outs(spark):
    rows = [pitcher(1, season=2021, ip="100.1", h=90, bb=30, so=80, hr=10),
            pitcher(1, season=2022, ip="50.2", h=40, bb=10, so=50, hr=5),
            pitcher(1, team_id=11, season=2022, ip="50.2", h=40, bb=10, so=50, hr=5)]   # traded: same line
    g = ModelGraph(raw_df(spark, rows), CFG)
    r = CA.player_career_pitching(g.stage_rosters, g.player_dimension).first()
    assert (r.seasons, r.outs, r.innings_pitched) == (2, 301 + 152, (301 + 152) / 3)
    assert r.career_era == 120 * 27 / 453     # ER 60 per season from the row builder
    assert r.career_whip == (130 + 40) * 3 / 453


def test_roster_turnover(spark):
    from tests.rows import raw_row
    rows = [raw_row(p, team_id=10, season=2021) for p in (1, 2, 3)] + \
           [raw_row(p, team_id=10, season=2022) for p in (2, 3, 4, 4)] + [raw_row(9, team_id=11, season=2022)]
    g = ModelGraph(raw_df(spark, rows), CFG)
    got = {(r.team_id, r.season): (r.roster_size, r.previous_roster_size, r.players_added, r.players_lost, r.players_kept)
           for r in CA.team_roster_turnover(g.stage_rosters).collect()}
    assert got == {(10, 2021): (3, 0, None, None, None), (10, 2022): (3, 3, 1, 1, 2), (11, 2022): (1, 0, None, None, None)}


def test_career_fielding(spark):
    from tests.rows import raw_row
    f = dict(POSITION_CODE="SS", POSITION_NAME="Shortstop")
    rows = [raw_row(1, season=2021, FIELDING_POSITION="SS", FIELDING_GAMES="100", FIELDING_INNINGS="800.1",
                    FIELDING_PUTOUTS="150", FIELDING_ASSISTS="300", FIELDING_ERRORS="10", FIELDING_DOUBLEPLAYS="60", **f),
            raw_row(1, season=2022, FIELDING_POSITION="SS", FIELDING_GAMES="50", FIELDING_INNINGS="400.2",
                    FIELDING_PUTOUTS="75", FIELDING_ASSISTS="150", FIELDING_ERRORS="5", FIELDING_DOUBLEPLAYS="30", **f),
            raw_row(1, team_id=11, season=2022, FIELDING_POSITION="SS", FIELDING_GAMES="50", FIELDING_INNINGS="400.2",
                    FIELDING_PUTOUTS="75", FIELDING_ASSISTS="150", FIELDING_ERRORS="5", FIELDING_DOUBLEPLAYS="30", **f)]
    g = ModelGraph(raw_df(spark, rows), CFG)
    r = CA.player_career_fielding(g.stage_rosters, g.player_dimension).first()
    assert (r.position_code, r.seasons, r.games, r.outs) == ("SS", 2, 150, 2401 + 1202)
    assert r.career_fielding_pct == 675 / 690
    assert r.career_range_factor_per_9 == 675 * 27 / 3603
