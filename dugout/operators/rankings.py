"""Player counts over ranges of seasons, and percentiles of qualified players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.similarity import distinct_means

#: Size of a player sketch as a power of two; its standard error is 0.4 %, and up to some thousand players it is nearly exact.
SKETCH = 16
_SKETCHES = ["players", "hitters", "pitchers"]


def player_sketches(hitting_fact: DataFrame, pitching_fact: DataFrame) -> DataFrame:
    """One row per season and team with mergeable sketches of its players, hitters and pitchers."""
    seen = hitting_fact.selectExpr("season", "team_id", "player_id AS players", "player_id AS hitters", "CAST(NULL AS BIGINT) AS pitchers").unionByName(
        pitching_fact.selectExpr("season", "team_id", "player_id AS players", "CAST(NULL AS BIGINT) AS hitters", "player_id AS pitchers"))
    return seen.groupBy("season", "team_id").agg(*[F.hll_sketch_agg(c, SKETCH).alias(c) for c in _SKETCHES])


def players_over_ranges(sketches: DataFrame) -> DataFrame:
    """Estimated distinct players of the league (team_id NULL) and each team over every range of seasons in ``sketches``."""
    merged = [F.hll_union_agg(c).alias(c) for c in _SKETCHES]
    league = sketches.groupBy("season").agg(*merged).withColumn("team_id", F.lit(None).cast("long"))
    seasons = sketches.select("season").distinct()
    ranges = seasons.toDF("first_season").join(F.broadcast(seasons.toDF("last_season")), F.expr("first_season <= last_season"))
    # a row for each two seasons
    within = sketches.unionByName(league).join(F.broadcast(ranges), F.expr("season BETWEEN first_season AND last_season"))
    return within.groupBy("team_id", "first_season", "last_season").agg(*merged).select(
        "team_id", "first_season", "last_season", *[F.hll_sketch_estimate(c).cast("double").alias(f"{c}_estimate") for c in _SKETCHES])


_RANKED = [  # (flag, metrics, with position)
    ("is_qualified_hitter", ["hitting_avg", "hitting_obp", "hitting_slg", "hitting_ops"], False),
    ("is_qualified_pitcher", ["pitching_era", "pitching_whip"], False),
    ("is_qualified_fielder", ["fielding_percentage", "range_factor_per_game"], True),
]
_LOWER_IS_BETTER = ["pitching_era", "pitching_whip"]


def qualified_percentiles(hitting_fact: DataFrame, pitching_fact: DataFrame, fielding_fact: DataFrame) -> DataFrame:
    """Percentile of each qualified player within the season (fielders: and position), by metric.

    A percentile counts the players with worse values and half of those with
    the same, the player included.  Players are first counted by value, so only
    distinct values are put in order; they are few, as statistics are rounded.
    """
    parts = []
    for fact, (flag, metrics, positioned) in zip((hitting_fact, pitching_fact, fielding_fact), _RANKED, strict=True):
        rows = fact.where(flag).withColumn("position_code", F.col("position_code") if positioned else F.lit(None).cast("string"))
        means = distinct_means(rows, ["player_id", "season", "position_code"], metrics)
        parts.append(means.unpivot(["player_id", "season", "position_code"], metrics, "metric", "value").where("value IS NOT NULL"))
    values = parts[0].unionByName(parts[1]).unionByName(parts[2])
    better = F.when(F.col("metric").isin(_LOWER_IS_BETTER), -F.col("value")).otherwise(F.col("value"))
    group = Window.partitionBy("season", "position_code", "metric")
    counts = values.groupBy("season", "position_code", "metric", "value").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(group.orderBy(better).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("season", F.col("position_code").alias("position"), "metric", "value",
                           (100 * (up_to - F.col("n") / 2) / F.sum("n").over(group)).alias("percentile"))
    return (values.join(ranked, ["season", "metric", "value"]).where("position_code <=> position")
            .select("player_id", "season", "position_code", "metric", "value", "percentile"))
