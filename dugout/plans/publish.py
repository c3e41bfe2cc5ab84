"""Runs that bring the whole warehouse, or all dashboard pages, up to date in one go."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.operators import dashboard as DB
from dugout.operators import ingest as IN
from dugout.operators import quality as Q
from dugout.plans import build as B
from dugout.plans import jobs
from dugout.plans.graph import ModelGraph
from dugout.sources import sinks as SK
from dugout.sources.raw import append_load, with_loads

STANDINGS = ["season", "team_name", "team_wins", "team_losses", "team_win_pct", "team_runs_scored", "team_era",
             "run_differential"]


def _best_of_each_season(report: DataFrame, flag: str, value: str, k: int) -> DataFrame:
    """Each season's k best rows; every task passes on k rows a season at most."""
    order = Window.partitionBy("season").orderBy(F.desc_nulls_last(value), F.asc("player_id"), F.asc("team_name"))
    return report.where(flag).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def publish_season_pages(spark: SparkSession, tables_dir: str, build: str | None = None, k: int = 10) -> DataFrame:
    """Write the dashboard tables of every season and sum them up, one row a season.

    The pages come from the reports of one finished build: the newest in the
    folder ``build``, or a new one.  They are written to a new folder by page:
    standings, the ``k`` best hitters and pitchers, and both overviews.
    """
    root = SK.shared_folder(spark)
    if build is None:
        g, _ = B.build_models(jobs.raw_table(spark, tables_dir), root, register=False)
    else:
        g = jobs.graph(spark, tables_dir, build=build)
    teams, players = g.team_season_report, g.player_season_report
    folder = SK.new_run_folder(root, "pages")
    pages = {"standings": teams.select(*STANDINGS), "league_overview": DB.league_overview(teams),
             "player_overview": DB.player_overview(players),
             "top_hitters": _best_of_each_season(players, "is_qualified_hitter", "hitting_ops", k),
             "top_pitchers": _best_of_each_season(players, "is_qualified_pitcher", "era_plus", k)}
    SK.write_tables({f"{folder}/{name}": page for name, page in pages.items()})
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in pages}
    out = written["league_overview"].join(written["player_overview"], "season", "full_outer")
    extent = written["standings"].groupBy("season").agg(*[F.expr(e) for e in (
        "max(team_runs_scored) AS most_runs", "min(team_wins) AS min_wins", "max(team_wins) AS max_wins",
        "min(team_losses) AS min_losses", "max(team_losses) AS max_losses", "count(1) AS standings_rows")])
    out = out.join(extent, "season", "left")
    for page, name in (("top_hitters", "top_hitter_rows"), ("top_pitchers", "top_pitcher_rows")):
        out = out.join(written[page].groupBy("season").agg(F.count(F.lit(1)).alias(name)), "season", "left")
    whole = ["best_record", "most_runs", "min_wins", "max_wins", "min_losses", "max_losses", "total_players",
             "qualified_hitters", "qualified_pitchers"]
    return out.selectExpr("season", "total_teams", "avg_runs_per_team", "avg_team_era",
                          *[f"CAST({c} AS BIGINT) AS {c}" for c in whole],
                          *[f"coalesce({c}, 0L) AS {c}" for c in ("standings_rows", "top_hitter_rows", "top_pitcher_rows")])


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None, loads: str | None = None) -> DataFrame:
    """Load pending batches, rebuild all models, check them and export the reports; one row a model.

    The stored raw table is never rewritten: pending batches become a load in
    the folder ``loads``, and the models read both.  The next run with the same
    folder finds them there and loads only what is new.  By default the folder
    lies under the shared one and belongs to ``tables_dir``.  Earlier builds stay
    readable until the new one is complete.  A failed check is reported and
    stops nothing.
    """
    root = SK.shared_folder(spark)
    stored, feeds = jobs.raw_table(spark, tables_dir), jobs.feed_tables(spark, tables_dir)
    loads = loads or f"{root}/refreshed-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    todo = IN.pending_batches(IN.parse_team_feed(feeds["team_feed"]), feeds["roster_feed"], with_loads(stored, loads))
    todo = SK.written(todo, SK.new_run_folder(root, "pending"))
    if not todo.isEmpty():
        append_load(IN.of_batches(IN.assemble_from_feeds(feeds, _dt.datetime.now()), todo), loads)
    raw = with_loads(stored, loads)
    g, run = B.build_models(raw, root, ModelConfig(as_of=as_of))
    SK.write_table(Q.run_checks(Q.ALL_CHECKS, lambda name: raw if name == "roster_loads" else g.model(name)),
                   f"{run}/quality/quality_report")
    SK.export_reports({name: g.model(name) for name in ("player_season_report", "team_season_report")}, f"{run}/exports")
    return _model_summary(g, raw, spark.read.parquet(f"{run}/quality/quality_report"))


def _model_summary(g: ModelGraph, raw: DataFrame, checks: DataFrame) -> DataFrame:
    counts = B.model_row_counts(g).unionByName(raw.agg(F.count(F.lit(1)).alias("row_count"))
                                               .select(F.lit("roster_loads").alias("model"), "row_count"))
    failed = checks.where("failures > 0").groupBy("model").agg(F.count(F.lit(1)).alias("checks_failed"))
    return counts.join(failed, "model", "left").selectExpr("model", "row_count", "coalesce(checks_failed, 0L) AS checks_failed")
