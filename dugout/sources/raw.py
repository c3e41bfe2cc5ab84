"""The raw roster table: one row per loaded roster entry, 80 columns.

The table is append-only and partitioned by SEASON.  Its stat columns are text
exactly as the feed sent them; staging applies types on read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.sources.sinks import complete_runs, mark_complete, new_run_folder

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType(),
          "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType()}
_COLUMNS = """
    PLAYER_ID bigint, TEAM_ID bigint, TEAM_NAME string, SEASON int, JERSEY_NUMBER string, POSITION_CODE string,
    POSITION_NAME string, POSITION_TYPE string, POSITION_ABBREVIATION string, STATUS string, FIRST_NAME string,
    LAST_NAME string, FULL_NAME string, PRIMARY_NUMBER string, BIRTH_DATE date, CURRENT_AGE int, BIRTH_CITY string,
    BIRTH_STATE_PROVINCE string, BIRTH_COUNTRY string, HEIGHT string, WEIGHT string, ACTIVE boolean,
    PRIMARY_POSITION_CODE string, PRIMARY_POSITION_NAME string, PRIMARY_POSITION_TYPE string,
    PRIMARY_POSITION_ABBREVIATION string, BATS string, THROWS string, DEBUT_DATE date, SERVICE_TIME string,
    ROOKIE_STATUS boolean, HITTING_AVG string, HITTING_OBP string, HITTING_SLG string, HITTING_OPS string,
    HITTING_GAMES string, HITTING_AB string, HITTING_RUNS string, HITTING_HITS string, HITTING_DOUBLES string,
    HITTING_TRIPLES string, HITTING_HR string, HITTING_RBI string, HITTING_BB string, HITTING_SO string,
    HITTING_SB string, HITTING_CS string, HITTING_HBP string, HITTING_IBB string, PITCHING_WINS string,
    PITCHING_LOSSES string, PITCHING_ERA string, PITCHING_GAMES string, PITCHING_GS string, PITCHING_CG string,
    PITCHING_SHO string, PITCHING_SV string, PITCHING_HOLDS string, PITCHING_IP string, PITCHING_HITS string,
    PITCHING_RUNS string, PITCHING_ER string, PITCHING_HR string, PITCHING_BB string, PITCHING_SO string,
    PITCHING_WHIP string, PITCHING_AVG string, PITCHING_K9 string, FIELDING_POSITION string, FIELDING_GAMES string,
    FIELDING_GS string, FIELDING_INNINGS string, FIELDING_CHANCES string, FIELDING_PUTOUTS string,
    FIELDING_ASSISTS string, FIELDING_ERRORS string, FIELDING_DOUBLEPLAYS string,
    FIELDING_FIELDINGPERCENTAGE string, LOADED_TIMESTAMP timestamp_ntz, ADDITIONAL_DATA string
"""
RAW_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in map(str.split, _COLUMNS.split(","))])
RAW_COLUMNS: list[str] = RAW_SCHEMA.names


def scan_rosters(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw roster table at ``path`` (a Parquet file or a season-partitioned folder)."""
    return spark.read.parquet(path)


def stream_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream over the table at ``path``: one Parquet file, or a folder to which files are added."""
    folder, name = os.path.split(path.rstrip("/"))
    folder = folder or "."
    # streams take a plain path for a folder; a pattern may also match a file
    return (spark.readStream.schema(schema).option("basePath", folder)
            .parquet(f"{folder}/{name[:-1]}[{name[-1]}]"))


def append_rosters(df: DataFrame, path: str) -> None:
    """Append a batch of 80-column rows to the raw table, partitioned by SEASON.

    There is no deduplication: loading the same batch twice stores it twice,
    and the data checks report the repeated keys.
    """
    (df.select(*RAW_COLUMNS)
       .write.mode("append")
       .partitionBy("SEASON")
       .parquet(path))


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an appended raw table back with the columns in their declared order."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def append_load(rows: DataFrame, root: str) -> None:
    """Add ``rows`` as one load to the raw table of loads under ``root``.

    Readers see a load only once its marker is there, so one that stopped
    half-way has added nothing, and the next run adds its rows again.  A load
    without rows gets no marker.
    """
    spark, load = rows.sparkSession, new_run_folder(root, "loads", prefix="load=")
    append_rosters(rows, load)
    if not read_raw_table(spark, load).isEmpty():
        mark_complete(spark, load, {"run": load})


def with_loads(stored: DataFrame, root: str) -> DataFrame:
    """The ``stored`` raw table and all finished loads under ``root``, but for batches that are stored as well."""
    spark = stored.sparkSession
    stored = stored.select(*RAW_COLUMNS)
    loads = complete_runs(spark, root, "loads")
    if not loads:
        return stored
    added = spark.read.schema(RAW_SCHEMA).option("basePath", f"{root}/loads").parquet(*loads).select(*RAW_COLUMNS)
    # two numbers a batch, so they go to the wide rows
    batches = F.broadcast(stored.select("SEASON", "TEAM_ID").distinct())
    return stored.unionByName(added.join(batches, ["SEASON", "TEAM_ID"], "left_anti"))
