"""Running row counts per (season, team_id) as the raw roster table grows.

The raw table is read as a file stream of appended Parquet files; a
streaming aggregate keeps one count per team-season in the state store
(partial aggregation before the shuffle, so a very large team is no hot
spot).  Each micro-batch emits the complete, small aggregate, which is
written as a snapshot folder of that batch id; the answer is the snapshot of
the newest batch.  Progress lives in the checkpoint, so a restart resumes
without recounting files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.raw import RAW_SCHEMA, stream_table
from dugout.sources.sinks import COMPLETE_MARKER, mark_complete


def snapshot_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch id writes a new attempt; every attempt holds the same counts
        attempt = f"{out}/batch={batch_id:012d}/attempt-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(f"{attempt}/counts")
        mark_complete(batch.sparkSession, attempt, {"run": attempt, "batch": str(batch_id)})
    return write


def start_load_audit(spark: SparkSession, source: str, out: str, checkpoint: str,
                     available_now: bool = True):
    """Start the audit stream over the raw table at ``source``, a Parquet file or a folder that grows."""
    raw = stream_table(spark, source, RAW_SCHEMA)
    counts = (raw.where(F.col("SEASON").isNotNull() & F.col("TEAM_ID").isNotNull())
              .groupBy(F.col("SEASON").alias("season"), F.col("TEAM_ID").alias("team_id"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(snapshot_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts of the newest completed snapshot written by the audit stream."""
    runs = spark.read.json(f"{out}/*/*/{COMPLETE_MARKER}").select("run", F.col("batch").cast("long"))
    latest = runs.orderBy(F.desc("batch"), F.desc("run")).first()
    return spark.read.parquet(f"{latest['run']}/counts")
