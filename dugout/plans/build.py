"""The full model build: write all sixteen models by layer and count their rows.

Staging is typed once from the raw table; every other model reads what was
written before it.  Models are written as Parquet, partitioned by season where
they have one, and those that don't need each other as concurrent jobs.  Each
group is re-read from its files before the next is planned, which cuts lineage
(an executor lost later recomputes from those files, not from the raw scan)
and lets the planner broadcast the small dimensions from their real sizes.

Catalog namespaces mirror the layers, one database each: staging and
intermediate models are views over their files, the others external tables.
They are registered only when all files of a run are complete, so a stopped
build leaves the catalog on the run before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.plans.graph import MODEL_LAYERS, ModelGraph
from dugout.sources.sinks import latest_complete_run, mark_complete, new_run_folder, write_tables

VIEW_LAYERS = {"staging", "intermediate"}
TABLE_NAMESPACE_PREFIX = "dugout_"

# Written in this order; each group needs only tables of earlier groups, is written as concurrent
# jobs, and is re-read before the next is planned.
WRITE_GROUPS = [
    ["stage_rosters"],
    ["hitting_seasons", "pitching_seasons", "fielding_seasons",
     "player_dimension", "team_dimension", "season_dimension", "position_dimension"],
    ["hitting_fact", "pitching_fact", "fielding_fact"],
    ["team_hitting_summary", "team_pitching_summary", "player_season_report", "league_leaders"],
    ["team_season_report"],
]


def read_model(path: str, like: DataFrame) -> DataFrame:
    """A written model with the columns of ``like``.

    The schema is given rather than found, as a season-partitioned model without rows leaves no file.
    """
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def register_models(spark: SparkSession, root: str, run: str, models: dict[str, DataFrame]) -> None:
    """Point the catalog at the files of a completed run, which ``models`` reads."""
    for model, layer in MODEL_LAYERS:
        db, path = f"{TABLE_NAMESPACE_PREFIX}{layer}", f"{run}/{layer}/{model}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/catalog/{db}'")
        columns = models[model].schema
        if layer in VIEW_LAYERS:
            none = ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in columns)
            rows = f"* FROM parquet.`{path}`" if models[model].inputFiles() else f"{none} WHERE false"
            spark.sql(f"CREATE OR REPLACE VIEW {db}.{model} AS SELECT {rows}")
            continue
        # dropping an external table removes only the catalog entry, never files
        spark.sql(f"DROP TABLE IF EXISTS {db}.{model}")
        by_season = "PARTITIONED BY (season)" if "season" in columns.names else ""
        spark.sql(f"CREATE TABLE {db}.{model} ({', '.join(f'{c.name} {c.dataType.simpleString()}' for c in columns)}) "
                  f"USING parquet {by_season} LOCATION '{path}'")
        if by_season:
            spark.catalog.recoverPartitions(f"{db}.{model}")


def write_models(graph: ModelGraph, run: str, groups: list[list[str]]) -> ModelGraph:
    """Write the models of each group to the run folder and go on from what was written."""
    layer_of = dict(MODEL_LAYERS)
    for group in groups:
        paths = {m: f"{run}/{layer_of[m]}/{m}" for m in group}
        frames = {m: graph.model(m) for m in group}
        write_tables({paths[m]: frames[m] for m in group}, "season")
        graph = graph.with_overrides(**{m: read_model(paths[m], frames[m]) for m in group})
    return graph


def build_models(raw: DataFrame, root: str, cfg: ModelConfig | None = None,
                 register: bool = True) -> tuple[ModelGraph, str]:
    """Write the model graph under a new run folder of ``root``; return the re-read graph and the run folder."""
    spark = raw.sparkSession
    run = new_run_folder(root, "models")
    graph = write_models(ModelGraph(raw, cfg), run, WRITE_GROUPS)
    mark_complete(spark, run, {"run": run, "built_at": graph.cfg.built_at.isoformat()})
    if register:
        register_models(spark, root, run, {m: graph.model(m) for m, _ in MODEL_LAYERS})
    return graph, run


def built_graph(raw: DataFrame, run: str, cfg: ModelConfig | None = None) -> ModelGraph:
    """The model graph of a completed build run: read back from its files.

    Dashboard and report queries served from here read the written tables
    (season-partitioned, so a season filter prunes files) instead of
    recomputing the graph from the raw table.
    """
    spark = raw.sparkSession
    lazy = ModelGraph(raw, cfg)
    layer_of = dict(MODEL_LAYERS)
    tables = {m: read_model(f"{run}/{layer_of[m]}/{m}", lazy.model(m)) for group in WRITE_GROUPS for m in group}
    return lazy.with_overrides(**tables)


def latest_built_graph(raw: DataFrame, root: str, cfg: ModelConfig | None = None) -> ModelGraph | None:
    """:func:`built_graph` of the newest completed build under ``root``, or None when there is none."""
    run = latest_complete_run(raw.sparkSession, root, "models")
    return None if run is None else built_graph(raw, run, cfg)


def model_row_counts(graph: ModelGraph) -> DataFrame:
    """Rows of each of the sixteen models, as (model, row_count)."""
    parts = [graph.model(m).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("model"), "row_count")
             for m, _ in MODEL_LAYERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_model_build(raw: DataFrame, root: str, cfg: ModelConfig | None = None) -> DataFrame:
    """Build and write all models, then report the row count of each."""
    graph, _ = build_models(raw, root, cfg)
    return model_row_counts(graph)
