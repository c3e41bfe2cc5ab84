"""Plan-shape guards for every job: what would break first at a very large scale."""

import inspect
import os

import pytest

from dugout.plans import jobs

# jobs that write or run streams are planned inside the job; they are covered elsewhere
WRITING = {"full_model_build", "export_reports", "quality_report", "ingest_landed_rosters",
           "validate_landed_responses", "stream_ingest_landed_rosters", "stream_load_audit"}
READERS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and name not in WRITING | {"raw_table", "feed_tables", "graph"})

AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _plan(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan


def _walk(node):
    yield node
    for c in _children(node):
        yield from _walk(c)


def _aggregated_below(node):
    for n in _walk(node):
        name = n.nodeName()
        if any(a in name for a in AGGREGATES):
            return True
        if "Scan" in name:
            return False
    return False


@pytest.mark.parametrize("name", READERS)
def test_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    text = plan.toString()
    for bad in FORBIDDEN:
        assert bad not in text, bad
    assert "collect_list" not in text and "collect_set" not in text
    for node in _walk(plan):
        if node.nodeName() == "Window":
            assert all(_aggregated_below(c) for c in _children(node)), "window over unaggregated rows"


@pytest.mark.parametrize("name", ["team_hitting_summary", "team_pitching_summary", "hitting_leaders",
                                  "pitching_leaders", "team_history", "career_summary", "audit_season_counts",
                                  "player_overview", "parse_roster_feed", "parse_person_feed"])
def test_hot_keys_are_reduced_before_the_shuffle(spark, data_root, name):
    # every aggregate is split into a map-side partial step and a final merge after the exchange
    text = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))).toString()
    assert "partial_" in text and "Exchange" in text


@pytest.mark.parametrize("name", ["hitting_fact", "pitching_fact", "fielding_fact", "team_season_report", "league_leaders"])
def test_player_rows_are_joined_by_player_only(spark, data_root, name):
    # there are few seasons, and one team may hold many rows; both must hold where no side is small enough to be broadcast unasked
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins = [n for n in _walk(_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))) if n.nodeName() == "SortMergeJoin"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert joins
    for join in joins:
        by_player = "player_id" in join.toString().splitlines()[0]
        assert by_player or all(_aggregated_below(side) for side in _children(join))
