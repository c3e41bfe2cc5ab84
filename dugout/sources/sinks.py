"""Writers: run folders, layered model tables, report extracts.

Every write goes to a fresh run folder under a caller-given root, so a rerun
never deletes anything: a run that stopped half-way leaves an unmarked
folder that readers ignore, and the next run writes complete tables and marks
them.  The root must be a folder that every executor sees (on a cluster the
shared folder named by ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPLETE_MARKER = "_complete"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide scratch folder: ``spark.checkpoint.dir`` of the session.

    A session on one machine (``local`` master) that names none gets a
    private folder, set as its checkpoint folder so later calls agree.  A
    cluster session must name a folder every executor reaches.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="dugout-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_folder(root: str, name: str, prefix: str = "run-") -> str:
    """A new, sortable, never-reused folder path ``<root>/<name>/run-<time>-<id>``."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name}/{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet to a folder of this run (``errorifexists``: never replaces data)."""
    w = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by and partition_by in df.columns:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder of this run and read it back, so that later steps don't compute it again."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], partition_by: str | None = None) -> None:
    """Write independent DataFrames (path -> frame) as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for done in [pool.submit(write_table, df, path, partition_by) for path, df in tables.items()]:
            done.result()


def mark_complete(spark: SparkSession, run: str, info: dict[str, str]) -> None:
    """Mark a run folder complete by writing a one-row manifest into it."""
    spark.createDataFrame([tuple(info.values())], list(info.keys())).coalesce(1) \
        .write.mode("errorifexists").json(f"{run}/{COMPLETE_MARKER}")


def complete_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """The run folders of ``name`` under ``root`` that were marked complete, oldest first."""
    try:
        runs = spark.read.json(f"{root.rstrip('/')}/{name}/*/{COMPLETE_MARKER}").select("run").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r["run"] for r in runs)


def latest_complete_run(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest run folder of ``name`` under ``root`` that was marked complete."""
    return max(complete_runs(spark, root, name), default=None)


def export_reports(reports: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write full Parquet extracts of the reports and count the rows read back from them."""
    spark = next(iter(reports.values())).sparkSession
    write_tables({f"{folder}/{name}": df for name, df in reports.items()})
    parts = [spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("report"), "row_count") for name in reports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
