"""Whole-warehouse runs agree with the single jobs that they put together."""

import os

import pytest

from dugout.plans import jobs, publish
from dugout.plans.graph import MODEL_NAMES
from dugout.sources.raw import append_load, append_rosters, read_raw_table, with_loads
from dugout.sources.sinks import complete_runs
from tests.rows import hitter, raw_df


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_season_pages_match_the_dashboard(spark, tables):
    got = {r.season: r for r in publish.publish_season_pages(spark, tables).collect()}
    league = {r.season: r for r in jobs.league_overview(spark, tables).collect()}
    players = {r.season: r for r in jobs.player_overview(spark, tables).collect()}
    assert set(got) == set(league) | set(players)
    for season, row in got.items():
        assert row.max_wins == row.best_record
        if season in league:
            assert (row.total_teams, row.avg_runs_per_team, row.avg_team_era, row.best_record) == tuple(league[season])[1:]
        if season in players:
            assert (row.total_players, row.qualified_hitters, row.qualified_pitchers) == tuple(players[season])[1:]
        assert row.top_hitter_rows == min(10, row.qualified_hitters or 0)
        assert row.top_pitcher_rows == min(10, row.qualified_pitchers or 0)
    assert got[2022].standings_rows == jobs.season_standings(spark, tables).count()


def test_refresh_loads_pending_batches_and_counts_every_model(spark, tables):
    got = {r.model: (r.row_count, r.checks_failed) for r in publish.refresh_warehouse(spark, tables).collect()}
    assert set(got) == {*MODEL_NAMES, "roster_loads"}
    stored = jobs.raw_table(spark, tables)
    todo = jobs.resume_ingest(spark, tables)
    every = jobs.ingest_landed_rosters(spark, tables).join(todo, ["season", "team_id"], "left_semi")
    assert got["roster_loads"][0] == stored.count() + sum(r.rows_loaded for r in every.collect())
    assert got["stage_rosters"][0] == got["roster_loads"][0]


def test_a_second_refresh_appends_nothing_and_a_stopped_load_is_repeated(spark, tables, scratch_dir):
    stored, loads = jobs.raw_table(spark, tables), os.path.join(scratch_dir, "mine")
    # a load that stopped before its marker was written
    append_rosters(stored.limit(5), f"{loads}/loads/load=stopped")
    first = sorted(publish.refresh_warehouse(spark, tables, loads=loads).collect())
    finished = complete_runs(spark, loads, "loads")
    assert len(finished) == 1
    n = with_loads(stored, loads).count()
    assert n == stored.count() + read_raw_table(spark, finished[0]).count() > stored.count()
    assert sorted(publish.refresh_warehouse(spark, tables, loads=loads).collect()) == first
    assert complete_runs(spark, loads, "loads") == finished and with_loads(stored, loads).count() == n
    # once a batch is in the stored table, its load no longer counts
    assert with_loads(with_loads(stored, loads), loads).count() == n


def test_loads_stay_where_they_lie(spark, scratch_dir):
    stored = raw_df(spark, [hitter(1)])
    append_load(stored, scratch_dir)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the stored table were large
    try:
        plan = with_loads(stored, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
