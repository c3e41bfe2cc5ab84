"""Continuous ingest of landed feed responses into the raw roster table.

The six landed feeds are read as file streams and unioned into one stream of
responses.  Each micro-batch

1. lands its responses in an append-only landing area, partitioned by feed
   and season (a replayed batch lands again; parsing keeps one response per
   request key, so a repeat changes nothing);
2. finds the team-season batches the new responses touch: every batch of a
   season whose team listing arrived, the batch of a roster response, and the
   batches whose landed rosters list a player whose person or stat response
   arrived;
3. assembles those batches in full from everything landed so far and replaces
   their seasons in the raw table, which is partitioned by season: the other
   batches of these seasons are copied as they are stored.  Only the roster
   responses of touched batches and the person and stat responses of players
   on those rosters are parsed.  A micro-batch that was stopped while it wrote
   assembles its seasons anew, whatever was stored.

Responses may arrive in any order and late: a batch is re-assembled whenever
one of its inputs arrives (and emptied if it no longer assembles to any
row), so once all input is processed the stored rows equal a batch load of
the whole input (apart from the load time).  The
raw table written here is owned by the stream; progress lives in the
checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.operators import ingest as IN
from dugout.sources import feeds as FD
from dugout.sources.raw import RAW_COLUMNS, RAW_SCHEMA, stream_table
from dugout.sources.sinks import mark_complete

_LANDED = ["feed", "response_id", "season", "team_id", "player_id", "fetched_at", "body"]


def _normalized(df: DataFrame, feed: str) -> DataFrame:
    cols = {c: F.col(c) for c in df.columns}
    return df.select(
        F.lit(feed).alias("feed"), cols["response_id"], cols["season"],
        cols.get("team_id", F.lit(None).cast("bigint")).alias("team_id"),
        cols.get("player_id", F.lit(None).cast("bigint")).alias("player_id"),
        cols["fetched_at"], cols["body"])


def response_stream(spark: SparkSession, source_dir: str, suffix: str = "") -> DataFrame:
    """One stream of all landed responses; each feed is a file or folder of ``source_dir`` named after it and ``suffix``."""
    out = None
    for feed in FD.FEEDS:
        s = _normalized(stream_table(spark, f"{source_dir}/{feed}{suffix}", FD.feed_schema(feed)), feed)
        out = s if out is None else out.unionByName(s)
    return out


def _landed_feeds(spark: SparkSession, landing: str, seasons: list[int]) -> dict[str, DataFrame]:
    landed = spark.read.parquet(landing).where(F.col("season").isin(seasons))
    feeds = {}
    for feed in FD.FEEDS:
        cols = [c.name for c in FD.feed_schema(feed).fields]
        feeds[feed] = landed.where(F.col("feed") == feed).select(*cols)
    return feeds


def _touched_batches(batch: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    rosters = IN.parse_roster_feed(feeds["roster_feed"]).select("season", "team_id", "player_id")
    by_listing = (batch.where(F.col("feed") == "team_feed").select("season").distinct()
                  .join(feeds["roster_feed"].select("season", "team_id").distinct(), "season"))
    by_roster = batch.where(F.col("feed") == "roster_feed").select("season", "team_id")
    by_player = (batch.where(F.col("player_id").isNotNull()).select("season", "player_id").distinct()
                 .join(rosters, ["season", "player_id"]).select("season", "team_id"))
    return by_listing.unionByName(by_roster).unionByName(by_player).distinct()


def _restricted(feeds: dict[str, DataFrame], touched: DataFrame) -> dict[str, DataFrame]:
    """Landed responses needed to assemble the touched batches, and no others."""
    batch_keys = ["season", "team_id"]
    rosters = feeds["roster_feed"].join(touched, batch_keys, "left_semi")
    players = IN.parse_roster_feed(rosters).select("season", "player_id").distinct()
    out = {"team_feed": feeds["team_feed"], "roster_feed": rosters}
    for name in ("person_feed", "hitting_feed", "pitching_feed", "fielding_feed"):
        out[name] = feeds[name].join(players, ["season", "player_id"], "left_semi")
    return out


def _begun_before(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Note that a micro-batch starts to write; tells whether it did so before and was stopped."""
    try:
        mark_complete(spark, f"{root}/begun/{batch_id}", {"batch": str(batch_id)})
    except AnalysisException as found:
        if found.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return True
    return False


def _stored_rows(spark: SparkSession, raw_path: str, seasons: list[int]) -> DataFrame:
    try:
        stored = spark.read.schema(RAW_SCHEMA).parquet(raw_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], RAW_SCHEMA)
    return stored.where(F.col("SEASON").isin(seasons)).select(*RAW_COLUMNS)


def _process(root: str):
    landing, raw_path = f"{root}/landing", f"{root}/roster_loads"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        seasons = [r["season"] for r in batch.select("season").distinct().collect()]
        if not seasons:
            batch.unpersist()
            return
        (batch.select(*_LANDED).write.mode("append").partitionBy("feed", "season")
         .parquet(landing))
        feeds = _landed_feeds(spark, landing, seasons)
        stored = _stored_rows(spark, raw_path, seasons)
        if _begun_before(spark, root, batch_id):
            # the stop may have come while seasons were replaced: trust none of their stored rows
            touched, kept = feeds["roster_feed"].select("season", "team_id").distinct(), stored.where("false")
        else:
            touched = _touched_batches(batch, feeds).persist()
            kept = stored.join(touched.selectExpr("season AS SEASON", "team_id AS TEAM_ID"), ["SEASON", "TEAM_ID"], "left_anti")
        rows = IN.assemble_from_feeds(_restricted(feeds, touched), _dt.datetime.now()).select(*RAW_COLUMNS)
        rows = rows.unionByName(kept).persist()
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("SEASON").parquet(raw_path))
        _empty_seasons(spark, raw_path, set(seasons) - {r["SEASON"] for r in rows.select("SEASON").distinct().collect()})
        for done in (rows, touched, batch):
            done.unpersist()
    return run


_DATA_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "SEASON"])


def _empty_seasons(spark: SparkSession, raw_path: str, seasons: set[int]) -> None:
    """Empty the stored ``seasons``: a dynamic overwrite only replaces partitions that receive rows."""
    for season in seasons:
        spark.createDataFrame([], _DATA_SCHEMA).write.mode("overwrite").parquet(f"{raw_path}/SEASON={season}")


def start_stream_ingest(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                        suffix: str = "", available_now: bool = True):
    """Start the ingest stream; landing and raw table live under ``root``."""
    writer = (response_stream(spark, source_dir, suffix).writeStream
              .foreachBatch(_process(root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per (season, team_id) in the stream's raw table."""
    raw = spark.read.parquet(f"{root}/roster_loads")
    return (raw.groupBy(F.col("SEASON").cast("int").alias("season"), F.col("TEAM_ID").cast("bigint").alias("team_id"))
            .agg(F.count(F.lit(1)).alias("rows_loaded")))


def new_stream_root(shared: str) -> str:
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    return f"{shared}/stream-ingest/run-{stamp}-{uuid.uuid4().hex[:8]}"
