"""Player comparison: the most similar seasons of other players.

Seasons are points in the space of six scaled rate metrics.  An exact nearest-
neighbour join needn't compare all of them with each other: points are divided
into cells of neighbours, each point first looks in its own cell, and then only
into cells whose bounds are nearer than the best it has found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.sources.sinks import written

METRICS = ["hitting_avg", "iso", "woba", "babip", "contact_rate", "bb_k_ratio"]
#: Points that a cell should hold, and how often space is halved at most (4,096 cells).
CELL, MAX_HALVINGS = 512, 12
#: About so many points tell where to halve space.
SAMPLE = 1 << 16

_POINT = "player_id long, season int, " + ", ".join(f"{m} double" for m in METRICS)
_FOUND = "player_id long, season int, similar_player_id long, similar_season int, distance double"


def distinct_means(rows: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """The mean of each metric's distinct values by ``keys``; repeats of a line count once."""
    mean = "try_divide(aggregate(array_sort(collect_set({0})), 0D, (total, v) -> total + v), size(collect_set({0}))) AS {0}"
    return rows.groupBy(*keys).agg(*[F.expr(mean.format(m)) for m in metrics])


def scaled_seasons(hitting_fact: DataFrame) -> DataFrame:
    """One point per qualified (player_id, season) with all metrics, each in standard deviations from the season's mean."""
    points = distinct_means(hitting_fact.where("is_qualified_hitter"), ["player_id", "season"], METRICS).dropna(subset=METRICS)
    spread = points.groupBy("season").agg(*[F.expr(e.format(m)) for m in METRICS for e in (
        "avg({0}) AS mean_{0}", "if(min({0}) = max({0}), 0D, stddev_pop({0})) AS sd_{0}")])
    # a row for each season
    return points.join(F.broadcast(spread), "season").selectExpr(
        "player_id", "season", *[f"coalesce(try_divide({m} - mean_{m}, sd_{m}), 0D) AS {m}" for m in METRICS])


def halve(sample: np.ndarray, halvings: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to divide space: the metric and the value of each cut, as a binary tree in level order."""
    metric, value = np.zeros(2 ** halvings - 1, int), np.full(2 ** halvings - 1, np.inf)
    parts = {0: sample}
    for cut in range(len(metric)):
        points = parts.pop(cut)
        if len(points):
            metric[cut] = np.argmax(np.ptp(points, axis=0))
            value[cut] = np.median(points[:, metric[cut]])
        above = points[:, metric[cut]] > value[cut]
        parts[2 * cut + 1], parts[2 * cut + 2] = points[~above], points[above]
    return metric, value


def cell_of(points: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell that each point falls into."""
    metric, value = cuts
    cell = np.zeros(len(points), int)
    while len(cell) and cell[0] < len(metric):
        cell = 2 * cell + 1 + (points[np.arange(len(points)), metric[cell]] > value[cell])
    return cell - len(metric)


def nearest(points: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of ``others`` to each of ``points``, without the player's own seasons."""
    found, there = [], others[METRICS].to_numpy()
    for start in range(0, len(points), CELL):
        some = points.iloc[start:start + CELL]
        squares = np.zeros((len(some), len(others)))
        for i, metric in enumerate(METRICS):
            squares += (some[metric].to_numpy()[:, None] - there[:, i]) ** 2
        squares[some["player_id"].to_numpy()[:, None] == others["player_id"].to_numpy()] = np.inf
        best = np.argpartition(squares, min(k, len(others)) - 1, axis=1)[:, :k]
        at = np.repeat(np.arange(len(some)), best.shape[1])
        best = best.ravel()
        found.append(pd.DataFrame({
            "player_id": some["player_id"].to_numpy()[at], "season": some["season"].to_numpy()[at],
            "similar_player_id": others["player_id"].to_numpy()[best], "similar_season": others["season"].to_numpy()[best],
            "distance": np.sqrt(squares[at, best])}))
    found = pd.concat(found)
    return found[np.isfinite(found["distance"])]


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("player_id", "season").orderBy("distance", "similar_player_id", "similar_season")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_hitters(hitting_fact: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar seasons of other players for every qualified hitter season.

    Intermediate tables go to ``folder``, which must be new.  Returns
    player_id, season, rank (from 1), similar_player_id, similar_season and
    distance; among equal distances the smaller ids come first.
    """
    points = written(scaled_seasons(hitting_fact), f"{folder}/points")
    n = points.count()
    halvings = min(MAX_HALVINGS, max(0, int(np.ceil(np.log2(max(n, 1) / CELL)))))
    sample = points.where(F.pmod(F.xxhash64("player_id", "season"), F.lit(max(n, 1))) < SAMPLE).select(*METRICS).toPandas()
    cuts = halve(sample.to_numpy(), halvings)

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=cell_of(batch[METRICS].to_numpy(), cuts))

    cells = written(points.mapInPandas(divide, f"{_POINT}, cell int"), f"{folder}/cells")
    near = written(cells.groupBy("cell").applyInPandas(lambda cell: nearest(cell, cell, k), _FOUND), f"{folder}/near")
    # how far a point must look; anywhere if its cell has fewer than k seasons of others
    reach = near.groupBy("player_id", "season").agg(F.when(F.count("distance") >= k, F.max("distance")).alias("reach"))
    bounds = cells.groupBy("cell").agg(*[f(m).alias(f"{f.__name__}_{m}") for f in (F.min, F.max) for m in METRICS]).toPandas()  # 4,096 rows at most
    low, high = (bounds[[f"{f}_{m}" for m in METRICS]].to_numpy() for f in ("min", "max"))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each other cell that may hold something nearer."""
        for batch in batches:
            for start in range(0, len(batch), CELL):
                some = batch.iloc[start:start + CELL]
                at = some[METRICS].to_numpy()[:, None]
                gap = np.sqrt((np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(2))
                point, cell = np.nonzero((gap <= some["reach"].fillna(np.inf).to_numpy()[:, None])
                                         & (bounds["cell"].to_numpy() != some["cell"].to_numpy()[:, None]))
                yield some.iloc[point][["player_id", "season", *METRICS]].assign(cell=bounds["cell"].to_numpy()[cell])

    visitors = cells.join(reach, ["player_id", "season"], "left").mapInPandas(visit, f"{_POINT}, cell int")
    far = visitors.groupBy("cell").cogroup(cells.groupBy("cell")).applyInPandas(
        lambda some, cell: nearest(some, cell, k) if len(some) else pd.DataFrame(columns=["player_id", "season", "similar_player_id", "similar_season", "distance"]),
        _FOUND)
    return _best(near.unionByName(far), k).select("player_id", "season", "rank", "similar_player_id", "similar_season", "distance")
