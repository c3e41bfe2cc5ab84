"""Load audits over the raw roster table and the landed feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_batch_count(raw: DataFrame, team_id: int, season: int) -> DataFrame:
    """Stored rows of one team-season batch (0 when none), repeats included."""
    return (raw.where((F.col("TEAM_ID") == team_id) & (F.col("SEASON") == season))
            .agg(F.count(F.lit(1)).alias("row_count")))


def audit_table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one small table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def namespace_row_counts(spark, namespace: str) -> DataFrame:
    """Row count of every table registered in a catalog namespace (for example one build layer)."""
    names = [t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    return audit_table_row_counts({n: spark.table(f"{namespace}.{n}") for n in sorted(names)})


def audit_season_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per season, ascending with a NULL season last."""
    return (raw.groupBy(F.col("SEASON").alias("season"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.asc_nulls_last("season")))


def audit_latest_season_team_counts(raw: DataFrame, season: int = 2024) -> DataFrame:
    """Raw rows per exact team name in ``season``, largest first."""
    return (raw.where(F.col("SEASON") == season)
            .groupBy(F.col("TEAM_NAME").alias("team_name"))
            .agg(F.count(F.lit(1)).alias("player_count"))
            .orderBy(F.desc("player_count"), F.asc_nulls_last("team_name")))


def stream_batch_counts(raw: DataFrame) -> DataFrame:
    """Rows per (season, team_id) of non-NULL keys; the aggregate kept by the streaming audit."""
    return (raw.where(F.col("SEASON").isNotNull() & F.col("TEAM_ID").isNotNull())
            .groupBy(F.col("SEASON").alias("season"), F.col("TEAM_ID").alias("team_id"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def preview_rosters(raw: DataFrame, n: int = 3) -> DataFrame:
    """A small ordered sample of the raw table for a quick look at a load."""
    return raw.orderBy("SEASON", "TEAM_ID", "PLAYER_ID", "LOADED_TIMESTAMP").limit(n)
