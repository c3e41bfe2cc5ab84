"""A refresh after one new batch gives the tables of a full build and leaves other seasons alone; the rows are made up."""

import datetime as dt

from dugout.config import ModelConfig
from dugout.plans import build, refresh
from dugout.plans.graph import ModelGraph
from tests.rows import hitter, pitcher, raw_df

CFG = ModelConfig(as_of=dt.date(2024, 10, 1), built_at=dt.datetime(2024, 10, 1))


def rows_of(df):
    """All rows without build times, and without the names of leaders, who may change among equals."""
    kept = [c for c in df.columns if not c.startswith("dbt_") and not c.endswith("_leader")]
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*kept).collect()), key=repr)


def test_refresh_after_a_batch(spark, scratch_dir):
    stored = [make(player, team_id=team, season=season) for season in (2021, 2022, 2023) for team in (10, 11)
              for make, player in ((hitter, 1000 * season + team), (pitcher, 2000 * season + team))]
    # a player who leads 2022 by name comes back in 2023 under another one
    stored.append(hitter(7, season=2022))
    batch = [hitter(7, team_id=12, season=2023, FULL_NAME="New Name"), pitcher(8, team_id=12, season=2023)]
    before_raw, raw = raw_df(spark, stored), raw_df(spark, stored + batch)
    before = refresh.stored_build(*build.build_models(before_raw, scratch_dir, CFG, register=False))
    assert refresh.latest_refresh(spark, scratch_dir) is None

    after, found = refresh.refresh_seasons(before, raw, 2023, scratch_dir, CFG)
    full = ModelGraph(raw, CFG)
    rewritten = {}
    for model in refresh.SEASON_MODELS:
        assert rows_of(after.model(model, full.model(model))) == rows_of(full.model(model))
        assert {s for m, s in after.seasons if m == model} == {r.season for r in full.model(model).select("season").distinct().collect()}
    for r in found.collect():
        rewritten.setdefault(r.season, set())
        if r.rewritten:
            rewritten[r.season].add(r.model)
    assert rewritten[2021] == set() and rewritten[2022] == {"hitting_fact", "player_season_report", "league_leaders"}
    assert rewritten[2023] >= {"hitting_fact", "pitching_fact", "team_season_report"} and "fielding_fact" not in rewritten[2023]
    assert after.seasons["hitting_fact", 2021] == before.seasons["hitting_fact", 2021] != after.seasons["hitting_fact", 2023]
    assert rows_of(after.model("player_dimension", full.player_dimension)) == rows_of(full.player_dimension)

    # the state is found again, and a refresh without new rows changes nothing
    again, found = refresh.refresh_seasons(refresh.latest_refresh(spark, scratch_dir), raw, 2023, scratch_dir, CFG)
    assert again.seasons == after.seasons and not any(r.rewritten for r in found.collect())
