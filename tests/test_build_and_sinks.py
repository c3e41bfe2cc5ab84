"""Full build, extracts, loads and plan shape over the smallest test tables."""

import datetime as dt
import os

import pytest

from dugout.config import ModelConfig
from dugout.plans import build as B
from dugout.plans import jobs
from dugout.plans.graph import MODEL_NAMES, ModelGraph
from dugout.sources import sinks as SK
from dugout.sources.raw import read_raw_table
from tests.rows import hitter, raw_df

CFG = ModelConfig(as_of=dt.date(2024, 10, 1), built_at=dt.datetime(2024, 10, 1))


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_full_build_counts_match_lazy_models_and_rerun(spark, tables, scratch_dir):
    raw = jobs.raw_table(spark, tables)
    lazy = ModelGraph(raw, CFG)
    want = {m: lazy.model(m).count() for m in MODEL_NAMES}
    first = {r.model: r.row_count for r in B.full_model_build(raw, scratch_dir, CFG).collect()}
    second = {r.model: r.row_count for r in B.full_model_build(raw, scratch_dir, CFG).collect()}
    assert first == want == second
    assert spark.table("dugout_core.player_dimension").count() == want["player_dimension"]
    assert spark.table("dugout_hitting.hitting_fact").count() == want["hitting_fact"]
    assert spark.table("dugout_staging.stage_rosters").count() == want["stage_rosters"]
    run = SK.latest_complete_run(spark, scratch_dir, "models")
    assert run is not None and spark.read.parquet(f"{run}/reports/team_season_report").count() == want["team_season_report"]


def test_written_tables_take_little_room(spark, scratch_dir):
    # keys are digests in hexadecimal, which take half the room when compressed well
    rows = spark.range(0, 20_000, 1, 1).selectExpr("md5(CAST(id AS STRING)) AS key")
    SK.write_table(rows, f"{scratch_dir}/keys")
    files = [os.path.join(scratch_dir, "keys", f) for f in os.listdir(f"{scratch_dir}/keys") if f.endswith(".parquet")]
    assert sum(map(os.path.getsize, files)) < 20_000 * 24


def test_export_round_trip(spark, tables, scratch_dir):
    g = ModelGraph(jobs.raw_table(spark, tables), CFG)
    reports = {"player_season_report": g.player_season_report, "team_season_report": g.team_season_report}
    counts = {r.report: r.row_count for r in SK.export_reports(reports, scratch_dir + "/x").collect()}
    assert counts == {k: v.count() for k, v in reports.items()}
    back = spark.read.parquet(scratch_dir + "/x/team_season_report")
    assert sorted(map(tuple, back.drop("dbt_created_at", "dbt_updated_at").collect()), key=repr) == \
        sorted(map(tuple, g.team_season_report.drop("dbt_created_at", "dbt_updated_at").collect()), key=repr)


def test_load_appends_and_resume_loads_only_missing(spark, tables, scratch_dir):
    feeds = jobs.feed_tables(spark, tables)
    raw_path = scratch_dir + "/roster_loads"
    first = {(r.season, r.team_id): r.rows_loaded for r in jobs.load_feeds(feeds, raw_path).collect()}
    assert first and sum(first.values()) == read_raw_table(spark, raw_path).count()
    again = jobs.load_feeds(feeds, raw_path).collect()
    assert sum(r.rows_loaded for r in again) == sum(first.values())
    assert read_raw_table(spark, raw_path).count() == 2 * sum(first.values())
    assert jobs.resume_load(feeds, raw_path).count() == 0
    fresh = scratch_dir + "/resumed"
    resumed = {(r.season, r.team_id): r.rows_loaded for r in jobs.resume_load(feeds, fresh).collect()}
    assert resumed == first


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["hitting_fact", "fielding_fact", "player_season_report", "team_season_report",
                                  "league_leaders", "player_dimension"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, tables, name):
    plan = _plan(ModelGraph(jobs.raw_table(spark, tables), CFG).model(name))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, tables):
    df = jobs.audit_latest_season_team_counts(spark, tables, 2024)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(SEASON), EqualTo(SEASON,2024)]" in plan
    assert "ReadSchema: struct<TEAM_NAME:string,SEASON:int>" in plan


def test_namespace_row_counts(spark, tables, scratch_dir):
    from dugout.operators.audits import namespace_row_counts

    raw = jobs.raw_table(spark, tables)
    B.build_models(raw, scratch_dir, CFG)
    got = {r.table_name: r.row_count for r in namespace_row_counts(spark, "dugout_core").collect()}
    lazy = ModelGraph(raw, CFG)
    assert got == {m: lazy.model(m).count() for m in
                   ("player_dimension", "position_dimension", "season_dimension", "team_dimension")}


def test_dashboard_reads_the_latest_build(spark, tables, scratch_dir):
    from dugout.operators import dashboard as DB

    raw = jobs.raw_table(spark, tables)
    B.build_models(raw, scratch_dir, CFG, register=False)
    built = B.latest_built_graph(raw, scratch_dir, CFG)
    lazy = ModelGraph(raw, CFG)
    assert built.team_season_report.columns == lazy.team_season_report.columns
    plan = _plan(DB.season_standings(built.team_season_report, 2022))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(season" in scan and "(season" in scan and "= 2022)" in scan
    def rows(df):
        # sums of doubles depend on summation order in their last bits
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)

    assert rows(DB.season_standings(built.team_season_report, 2022)) == \
        rows(DB.season_standings(lazy.team_season_report, 2022))


def test_cluster_sessions_need_a_shared_folder():
    # a stand-in session object: a cluster master and no checkpoint folder configured
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://cluster:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        SK.shared_folder(Session())
    Session.conf = type("C", (), {"get": lambda self, k, d=None: "hdfs://shared/ckpt/" if k == "spark.checkpoint.dir" else d})()
    assert SK.shared_folder(Session()) == "hdfs://shared/ckpt"


def test_dashboards_and_checks_read_a_finished_build(spark, data_root, scratch_dir):
    from dugout.plans import build, jobs

    tables = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError, match="no finished build"):
        jobs.season_standings(spark, tables, build=scratch_dir)
    build.build_models(jobs.raw_table(spark, tables), scratch_dir, register=False)
    for job in (jobs.season_standings, jobs.top_hitters_by_ops, jobs.league_overview, jobs.check_reports):
        served = job(spark, tables, build=scratch_dir)
        assert sorted(map(str, served.collect())) == sorted(map(str, job(spark, tables).collect()))
        assert not any("roster_loads" in f for f in served.inputFiles())
    plan = jobs.season_standings(spark, tables, build=scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan


@pytest.mark.parametrize("rows", [[], ["hitter"]])
def test_models_without_rows_become_empty_tables(spark, scratch_dir, rows):
    raw = raw_df(spark, [hitter(1) for _ in rows])
    counts = {r.model: r.row_count for r in B.full_model_build(raw, scratch_dir, CFG).collect()}
    assert counts == {m: ModelGraph(raw, CFG).model(m).count() for m in MODEL_NAMES} and counts["fielding_fact"] == 0
    for name in ("dugout_fielding.fielding_fact", "dugout_intermediate.fielding_seasons"):
        assert spark.table(name).count() == 0 and "season" in spark.table(name).columns
    assert B.latest_built_graph(raw, scratch_dir, CFG).fielding_fact.count() == 0
