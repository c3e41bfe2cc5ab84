"""Jobs that compare players, seasons and loads, and the stored rosters with the feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import ingest as IN
from dugout.operators import rankings as RK
from dugout.operators import reconcile as RC
from dugout.operators import similarity as SI
from dugout.plans import jobs
from dugout.sources import sinks as SK
from dugout.streaming import load_sessions as LS


def similar_hitters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every qualified hitter season, the ``k`` most similar seasons of other players."""
    folder = SK.new_run_folder(SK.shared_folder(spark), "similar-hitters")
    return SI.similar_hitters(jobs.graph(spark, tables_dir).hitting_fact, folder, k)


def reconcile_stored_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose stored season no longer matches the landed responses.

    The players and the list of team-season batches to reload are written to a new folder.
    """
    landed = IN.assemble_from_feeds(jobs.feed_tables(spark, tables_dir), _dt.datetime.now())
    folder = SK.new_run_folder(SK.shared_folder(spark), "reconciliation")
    players = SK.written(RC.reconcile_rosters(landed, jobs.raw_table(spark, tables_dir)), f"{folder}/players")
    SK.write_table(players.select("season", "team_id").distinct(), f"{folder}/batches_to_reload")
    return players


def load_sessions(spark: SparkSession, tables_dir: str, gap: int = 300) -> DataFrame:
    """The loads that filled the raw roster table, which more than ``gap`` seconds keep apart, from a stream over the table."""
    root = SK.new_run_folder(SK.shared_folder(spark), "load-sessions")
    LS.start_load_sessions(spark, f"{tables_dir}/roster_loads.parquet", f"{root}/snapshots", f"{root}/_checkpoint", gap).awaitTermination()
    return LS.latest_loads(spark, f"{root}/snapshots", gap)


def players_over_season_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different players of the league and each team over every range of seasons, estimated from one stored summary per season and team."""
    g = jobs.graph(spark, tables_dir)
    folder = SK.new_run_folder(SK.shared_folder(spark), "player-sketches")
    return RK.players_over_ranges(SK.written(RK.player_sketches(g.hitting_fact, g.pitching_fact), f"{folder}/sketches"))


def qualified_player_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile of every qualified player in the baseline metrics of the season."""
    g = jobs.graph(spark, tables_dir)
    return RK.qualified_percentiles(g.hitting_fact, g.pitching_fact, g.fielding_fact)
