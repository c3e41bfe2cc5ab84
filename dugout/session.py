"""Session settings the jobs are designed for.

Joins against dimensions rely on adaptive execution to measure the small
side at runtime (broadcast when it is small, sort-merge otherwise), to split
skewed partitions of a hot key, and to coalesce the many shuffle partitions
sized for the largest stage into fewer tasks for small stages.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: partitions sized for hundreds of MB per task,
# a high initial shuffle width that adaptive execution coalesces, skew
# splitting of hot keys, and no eager broadcast beyond a measured 64 MB.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.showConsoleProgress": "false",
    # no web server from batch jobs; event logs are the record of stage and task times
    "spark.ui.enabled": "false",
}


def local_conf(cores: int) -> dict[str, str]:
    """The same design on one machine: shuffle width of a few tasks per core."""
    return {**CLUSTER_CONF,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(cores * 4),
            "spark.sql.shuffle.partitions": str(cores * 2)}


def build_session(app: str = "dugout", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``conf`` (default :data:`CLUSTER_CONF`) applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in (conf or CLUSTER_CONF).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
