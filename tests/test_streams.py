"""Streaming ingest and load audit reach the batch results, also with late input and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dugout.operators import audits as AU
from dugout.operators import ingest as IN
from dugout.plans import comparisons, jobs
from dugout.sources import feeds as FD
from dugout.streaming import ingest as SI
from dugout.streaming import load_audit as LA


def _rows(df):
    return sorted(map(tuple, df.drop("LOADED_TIMESTAMP").collect()), key=repr)


def test_stream_ingest_with_late_responses_equals_batch_load(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    feeds = jobs.feed_tables(spark, tables)
    src, root = scratch_dir + "/src", scratch_dir + "/out"
    early = {"team_feed", "roster_feed"}
    for name, df in feeds.items():
        if name in early:
            df.write.parquet(f"{src}/{name}/part=1")
        else:
            # the older half of each player feed arrives first, the rest later
            df.where(F.col("response_id") % 2 == 0).write.parquet(f"{src}/{name}/part=1")
    cp = root + "/_checkpoint"
    SI.start_stream_ingest(spark, src, root, cp).awaitTermination()
    for name, df in feeds.items():
        if name not in early:
            df.where(F.col("response_id") % 2 == 1).write.parquet(f"{src}/{name}/part=2")
    SI.start_stream_ingest(spark, src, root, cp).awaitTermination()   # restart from the checkpoint
    stored = spark.read.parquet(root + "/roster_loads")
    batch = IN.assemble_from_feeds(feeds, dt.datetime(2025, 1, 1))
    cols = [c for c in batch.columns]
    assert _rows(stored.select(*cols)) == _rows(batch)
    got = {(r.season, r.team_id): r.rows_loaded for r in SI.stored_batch_counts(spark, root).collect()}
    want = {(r.SEASON, r.TEAM_ID): r["count"] for r in batch.groupBy("SEASON", "TEAM_ID").count().collect()}
    assert got == want


def test_load_audit_counts_and_restart(spark, data_root, scratch_dir):
    raw = jobs.raw_table(spark, os.path.join(data_root, "sf0.001"))
    src, out, cp = scratch_dir + "/raw", scratch_dir + "/snap", scratch_dir + "/cp"
    raw.where("SEASON < 2023").write.partitionBy("SEASON").parquet(src)
    LA.start_load_audit(spark, src, out, cp).awaitTermination()
    raw.where("SEASON >= 2023").write.mode("append").partitionBy("SEASON").parquet(src)
    LA.start_load_audit(spark, src, out, cp).awaitTermination()
    got = {(r.season, r.team_id): r.row_count for r in LA.latest_counts(spark, out).collect()}
    want = {(r.season, r.team_id): r.row_count for r in AU.stream_batch_counts(raw).collect()}
    assert got == want


def test_stream_empties_a_batch_whose_rows_vanish(spark, scratch_dir):
    """A later, empty person response removes the only player of a batch (all responses made up)."""
    import json

    t0 = dt.datetime(2024, 3, 1)

    def write(name, rows, part):
        spark.createDataFrame(rows, FD.feed_schema(name)).write.parquet(f"{src}/{name}/part={part}")

    src, root = scratch_dir + "/src", scratch_dir + "/out"
    write("team_feed", [(1, 2022, t0, json.dumps({"teams": [{"id": 10, "name": "A", "active": True,
                                                              "sport": {"id": 1}}]}))], 1)
    write("roster_feed", [(2, 2022, 10, t0, json.dumps({"roster": [{"person": {"id": 7}}]}))], 1)
    write("person_feed", [(3, 2022, 7, t0, json.dumps({"people": [{"id": 7, "fullName": "Sam"}]}))], 1)
    for name in ("hitting_feed", "pitching_feed", "fielding_feed"):
        write(name, [(4, 2022, 7, t0, '{"stats": []}')], 1)
    cp = root + "/_checkpoint"
    SI.start_stream_ingest(spark, src, root, cp).awaitTermination()
    assert spark.read.parquet(root + "/roster_loads").count() == 1
    write("person_feed", [(5, 2022, 7, t0 + dt.timedelta(days=1), '{"people": []}')], 2)
    SI.start_stream_ingest(spark, src, root, cp).awaitTermination()
    assert spark.read.parquet(root + "/roster_loads").count() == 0


@pytest.mark.parametrize("job", [
    comparisons.load_sessions, jobs.stream_load_audit, jobs.stream_ingest_landed_rosters,
])
def test_streams_read_tables_stored_as_folders(spark, data_root, scratch_dir, job):
    tables = os.path.join(data_root, "sf0.001")
    for name in [*FD.FEEDS, "roster_loads"]:
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert sorted(job(spark, scratch_dir).collect()) == sorted(job(spark, tables).collect()) != []


def test_a_stopped_micro_batch_assembles_its_seasons_anew(spark, data_root, scratch_dir):
    tables, stored = os.path.join(data_root, "sf0.001"), scratch_dir + "/roster_loads"
    whole = IN.assemble_from_feeds(jobs.feed_tables(spark, tables), dt.datetime(2025, 1, 1))
    SI._begun_before(spark, scratch_dir, 0)  # as if the first micro-batch had been stopped while it wrote
    whole.limit(5).write.partitionBy("SEASON").parquet(stored)
    SI.start_stream_ingest(spark, tables, scratch_dir, scratch_dir + "/_checkpoint", suffix=".parquet").awaitTermination()
    assert _rows(spark.read.parquet(stored).select(*whole.columns)) == _rows(whole)
