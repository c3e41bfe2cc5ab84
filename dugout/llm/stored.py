"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dugout.sources.sinks import new_run_folder, shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    Later steps then start from files, whatever happens to the executors that
    made them, and nothing is computed twice.
    """
    path = new_run_folder(shared_folder(df.sparkSession), name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
