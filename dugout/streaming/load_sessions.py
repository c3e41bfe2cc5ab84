"""The loads that filled the raw roster table, told apart by pauses between load times.

Rows come in any order and as late as they like, so no watermark may drop them.
The stream keeps one small count for each slot of time and team-season batch:
slots are as long as the shortest pause, so all rows of one belong to one load.
The loads are put together from the slots, whose number grows with time and not
with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.sources.raw import RAW_SCHEMA, stream_table
from dugout.streaming.load_audit import latest_counts, snapshot_writer


def slot_counts(raw: DataFrame, gap: int) -> DataFrame:
    """First and last load time and rows of each batch in each slot of ``gap`` seconds."""
    return (raw.groupBy(F.window("LOADED_TIMESTAMP", f"{gap} seconds").alias("slot"), F.col("SEASON").alias("season"), F.col("TEAM_ID").alias("team_id"))
            .agg(F.min("LOADED_TIMESTAMP").alias("first"), F.max("LOADED_TIMESTAMP").alias("last"), F.count(F.lit(1)).alias("rows")))


def loads(counts: DataFrame, gap: int) -> DataFrame:
    """Slots at most ``gap`` seconds apart make one load: load_start, load_end, row_count and batches."""
    slots = counts.groupBy("slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.orderBy("first")  # over slots, not rows
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"make_dt_interval(0, 0, 0, {gap})"), F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).select("slot", F.sum("begins").over(in_order).alias("load"))
    return (counts.join(numbered, "slot").groupBy("load", "season", "team_id")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"))
            .groupBy("load").agg(F.min("first").alias("load_start"), F.max("last").alias("load_end"), F.sum("rows").alias("row_count"),
                                 F.count(F.lit(1)).alias("batches")).drop("load"))


def start_load_sessions(spark: SparkSession, source: str, out: str, checkpoint: str, gap: int):
    """Count the slots of the raw table at ``source``, a Parquet file or a folder; a restart goes on from the checkpoint."""
    raw = stream_table(spark, source, RAW_SCHEMA)
    return (slot_counts(raw, gap).writeStream.outputMode("complete").foreachBatch(snapshot_writer(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_loads(spark: SparkSession, out: str, gap: int) -> DataFrame:
    """The loads as of the newest finished snapshot."""
    return loads(latest_counts(spark, out), gap)
