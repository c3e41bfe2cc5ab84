"""Refresh of stored models after one new team-season batch.

A batch changes more than its own season: a player's latest name shows in all
seasons of the player, and a team's new name multiplies all rows of the team.
The new dimensions tell which seasons can differ.  Only these are built again,
and of them only those with other rows than before take the place of the stored
ones.  Stored files are never touched: a refresh writes a run folder of its own
and a list of which run holds each season of each model.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.operators import reports as R
from dugout.plans import build as B
from dugout.plans.graph import MODEL_LAYERS, ModelGraph
from dugout.sources import sinks as SK

#: Models whose seasons are refreshed one by one.
SEASON_MODELS = ["hitting_fact", "pitching_fact", "fielding_fact", "team_hitting_summary", "team_pitching_summary",
                 "player_season_report", "team_season_report", "league_leaders"]
#: What the facts take from each dimension, after its id.
_SHOWN = {"player_dimension": ["player_id", "full_name", "primary_position_code", "primary_position_name"],
          "team_dimension": ["team_id", "team_name"], "position_dimension": ["position_code", "position_name", "position_group"]}
_DIMENSIONS = [m for m, layer in MODEL_LAYERS if layer == "core"]
_AUDIT = {"dbt_created_at", "dbt_updated_at"}


class StoredModels(NamedTuple):
    """Where the current dimensions and each season of each model lie."""

    dimensions: str
    seasons: dict[tuple[str, int], str]

    def model(self, name: str, like: DataFrame) -> DataFrame:
        """A stored model with the columns of ``like``, put together from the runs that hold its seasons."""
        if name in _DIMENSIONS:
            return _read(self.dimensions, name, like)
        runs = defaultdict(list)
        for (model, season), run in self.seasons.items():
            if model == name:
                runs[run].append(season)
        parts = [_read(run, name, like).where(F.col("season").isin(seasons)) for run, seasons in runs.items()]
        return reduce(DataFrame.unionByName, parts) if parts else like.where("false")


def _read(run: str, name: str, like: DataFrame) -> DataFrame:
    return B.read_model(f"{run}/{dict(MODEL_LAYERS)[name]}/{name}", like)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def stored_build(graph: ModelGraph, run: str) -> StoredModels:
    """The state that a full build left behind."""
    found = _union([graph.model(m).select(F.lit(m).alias("model"), "season").distinct() for m in SEASON_MODELS])
    return StoredModels(run, {(r.model, r.season): run for r in found.collect()})  # eight rows for each season


def latest_refresh(spark: SparkSession, root: str) -> StoredModels | None:
    """The state after the newest finished refresh under ``root``, or None when there is none."""
    run = SK.latest_complete_run(spark, root, "refreshes")
    return run and StoredModels(run, {(r.model, r.season): r.run for r in spark.read.parquet(f"{run}/seasons").collect()})


def affected_seasons(staged: DataFrame, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Seasons with rows that show a player, team or position whose dimension row is not what it was."""
    changed = {name: _union([a.select(*shown).subtract(b.select(*shown)) for a, b in ((old[name], new[name]), (new[name], old[name]))]).select(shown[0]).distinct()
               for name, shown in _SHOWN.items()}
    at = {"player_dimension": "player_id", "team_dimension": "team_id", "position_dimension": "fielding_position"}
    return _union([staged.select("season", F.col(at[name]).alias(ids.columns[0])).join(ids, ids.columns[0], "left_semi").select("season")
                   for name, ids in changed.items()]).distinct()


def _fingerprints(model: str, rows: DataFrame) -> DataFrame:
    """Tells the rows of two seasons apart, apart from their order, build times and the last digits of sums."""
    left_out = {c for c in rows.columns if model == "league_leaders" and c.endswith("_leader")} | _AUDIT
    values = [f"round({c}, 6) + 0D" if kind == "double" else c for c, kind in rows.dtypes if c not in left_out]
    return (rows.selectExpr("season", f"xxhash64({', '.join(values)}) AS h").groupBy("season")
            .agg(*[F.expr(e) for e in ("count(1) AS n", "sum(h & 4294967295L) AS low", "sum(shiftright(h, 32)) AS high")])
            .select(F.lit(model).alias("model"), "season", "n", "low", "high"))


def refresh_seasons(before: StoredModels, raw: DataFrame, season: int, root: str, cfg: ModelConfig | None = None) -> tuple[StoredModels, DataFrame]:
    """Bring stored models up to date with ``raw``, to which a batch of ``season`` was added.

    Returns the new state and one row per model and season: model, season,
    row_count and rewritten (whether other rows took the place of the stored
    ones).  Until the refresh is complete, readers find the state before it.
    """
    spark, run = raw.sparkSession, SK.new_run_folder(root, "refreshes")
    whole = B.write_models(ModelGraph(raw, cfg), run, [_DIMENSIONS])
    new = {name: whole.model(name) for name in _DIMENSIONS}
    old = {name: before.model(name, new[name]) for name in _DIMENSIONS}
    affected = {r.season for r in affected_seasons(whole.stage_rosters, old, new).collect()} | {season}  # a row for each season
    some = ModelGraph(raw.where(F.col("SEASON").isin(sorted(affected))), whole.cfg, new)
    # the models between staging and facts are only selections from staging, and nothing reads them later
    some = B.write_models(some, run, [[m for m in group if m in ("stage_rosters", *SEASON_MODELS)] for group in B.WRITE_GROUPS])

    stored = {m: before.model(m, some.model(m)).where(F.col("season").isin(sorted(affected))) for m in SEASON_MODELS}
    prints = [_union([_fingerprints(m, tables(m)) for m in SEASON_MODELS]) for tables in (some.model, stored.get)]
    same = {(r.model, r.season) for r in prints[0].intersect(prints[1]).collect()}
    true = {r.season for r in R.seasons_with_true_leaders(stored["league_leaders"], some.hitting_fact, some.pitching_fact).collect()}
    rewritten = {(r.model, r.season) for r in prints[0].collect()
                 if (r.model, r.season) not in same or (r.model == "league_leaders" and r.season not in true)}

    after = StoredModels(run, {**before.seasons, **dict.fromkeys(rewritten, run)})
    SK.write_table(spark.createDataFrame([(m, s, r) for (m, s), r in after.seasons.items()], "model string, season int, run string"), f"{run}/seasons")
    SK.mark_complete(spark, run, {"run": run, "built_at": some.cfg.built_at.isoformat()})
    counts = _union([after.model(m, some.model(m)).groupBy("season").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("model"), "season", "row_count")
                     for m in SEASON_MODELS])
    marked = spark.createDataFrame([(m, s, True) for m, s in rewritten], "model string, season int, rewritten boolean")
    return after, counts.join(F.broadcast(marked), ["model", "season"], "left").withColumn("rewritten", F.coalesce("rewritten", F.lit(False)))
