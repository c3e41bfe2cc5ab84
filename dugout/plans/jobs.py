"""Runnable jobs: one function per published query, each ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet
(``roster_loads.parquet`` and the six landed feeds).  Jobs that write
(builds, extracts, loads, quarantine, streams) write into new run folders
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.operators import audits as AU
from dugout.operators import careers as CA
from dugout.operators import dashboard as DB
from dugout.operators import dimensions as D
from dugout.operators import facts as FT
from dugout.operators import ingest as IN
from dugout.operators import quality as Q
from dugout.operators import reports as R
from dugout.operators import seasons as S
from dugout.plans import build as B
from dugout.plans.graph import ModelGraph
from dugout.sources import feeds as FD
from dugout.sources import sinks as SK
from dugout.sources.raw import RAW_SCHEMA, append_rosters, read_raw_table


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/roster_loads.parquet")


def feed_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {f: FD.read_feed(spark, f"{tables_dir}/{f}.parquet", f) for f in FD.FEEDS}


def graph(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None, build: str | None = None) -> ModelGraph:
    """The models over the raw table; read from the newest finished build in the folder ``build``, if one is given."""
    raw, cfg = raw_table(spark, tables_dir), ModelConfig(as_of=as_of)
    if build is None:
        return ModelGraph(raw, cfg)
    built = B.latest_built_graph(raw, build, cfg)
    if built is None:
        raise ValueError(f"no finished build in {build}")
    return built


# ---- staging and season models -------------------------------------------------------------

def stage_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw roster table typed and renamed, with surrogate keys; no rows dropped."""
    return graph(spark, tables_dir).stage_rosters


def hitting_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a hitting line, plus singles, plate appearances, total bases and qualification."""
    return graph(spark, tables_dir).hitting_seasons


def pitching_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a pitching line, plus qualification and pitcher role."""
    return graph(spark, tables_dir).pitching_seasons


def fielding_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a fielding line, recomputed chances, qualification and position type."""
    return graph(spark, tables_dir).fielding_seasons


def computed_fielding_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fielding percentage recomputed from putouts, assists and errors for every fielding row."""
    return S.computed_fielding_pct(graph(spark, tables_dir).fielding_seasons)


# ---- dimensions ----------------------------------------------------------------------------

def latest_player_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's most recent roster row (latest season, then latest load)."""
    return D.latest_player_record(graph(spark, tables_dir).stage_rosters)


def career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's first and last season and counts of distinct seasons and teams."""
    return D.career_summary(graph(spark, tables_dir).stage_rosters)


def team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team id's first and last season in the data."""
    return D.team_history(graph(spark, tables_dir).stage_rosters)


def player_dimension(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Player dimension: latest biography, career span and Active/Retired status."""
    return graph(spark, tables_dir, as_of).player_dimension


def team_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team dimension: one row per team id and name, with the team's span of seasons."""
    return graph(spark, tables_dir).team_dimension


def team_dimension_latest_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team dimension variant with one row per team id and its latest name."""
    return D.team_dimension_latest_name(graph(spark, tables_dir).stage_rosters)


def season_dimension(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Season dimension: name, Completed/Current/Future status and decade."""
    return graph(spark, tables_dir, as_of).season_dimension


def position_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position dimension from roster positions and fielding-only codes."""
    return graph(spark, tables_dir).position_dimension


def fielding_only_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fielding position codes that never appear as a roster position code."""
    return D.fielding_only_positions(graph(spark, tables_dir).stage_rosters)


# ---- baselines and facts -------------------------------------------------------------------

def league_hitting_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-season means of qualified hitters' OPS, AVG, OBP and SLG."""
    return FT.league_hitting_baselines(graph(spark, tables_dir).hitting_seasons)


def league_pitching_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-season means of qualified pitchers' ERA and WHIP."""
    return FT.league_pitching_baselines(graph(spark, tables_dir).pitching_seasons)


def position_fielding_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-season, per-position means of qualified fielders' fielding percentage and range."""
    return FT.position_fielding_baselines(graph(spark, tables_dir).fielding_seasons)


def hitting_fact(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Player-season hitting fact with rate metrics and OPS+."""
    return graph(spark, tables_dir, as_of).hitting_fact


def pitching_fact(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Player-season pitching fact with FIP, per-nine rates, ERA+ and WHIP+."""
    return graph(spark, tables_dir, as_of).pitching_fact


def fielding_fact(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Player-season-position fielding fact with range metrics and position-relative ratings."""
    return graph(spark, tables_dir, as_of).fielding_fact


# ---- team summaries and reports ------------------------------------------------------------

def team_hitting_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-season hitting totals and team batting rates."""
    return graph(spark, tables_dir).team_hitting_summary


def team_pitching_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-season pitching totals, ERA, WHIP, per-nine rates, record and staff counts."""
    return graph(spark, tables_dir).team_pitching_summary


def team_season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team-season standings with run differential and Pythagorean expectation."""
    return graph(spark, tables_dir).team_season_report


def player_season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hitting and pitching side by side per player, team and season, with type and primary skill."""
    return graph(spark, tables_dir).player_season_report


def player_season_report_null_as_false(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player type and primary skill reading a missing side as not qualified."""
    g = graph(spark, tables_dir)
    return R.player_season_report_null_as_false(g.hitting_fact, g.pitching_fact)


def hitting_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's hitting leaders in six categories."""
    return R.hitting_leaders(graph(spark, tables_dir).hitting_fact)


def pitching_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's pitching leaders in six categories."""
    return R.pitching_leaders(graph(spark, tables_dir).pitching_fact)


def league_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard row per season with both hitting and pitching leaders."""
    return graph(spark, tables_dir).league_leaders


# ---- career views ------------------------------------------------------------------------

def player_career_hitting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career hitting totals and rates per player, each season line counted once."""
    g = graph(spark, tables_dir)
    return CA.player_career_hitting(g.stage_rosters, g.player_dimension)


def player_ops_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's OPS by season with the change from the previous season."""
    return CA.player_ops_trend(graph(spark, tables_dir).stage_rosters)


def player_career_pitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career pitching totals and rates per player, innings summed as outs."""
    g = graph(spark, tables_dir)
    return CA.player_career_pitching(g.stage_rosters, g.player_dimension)


def player_career_fielding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career fielding totals and rates per player and position, innings summed as outs."""
    g = graph(spark, tables_dir)
    return CA.player_career_fielding(g.stage_rosters, g.player_dimension)


def team_roster_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season, roster size and players added, lost and kept."""
    return CA.team_roster_turnover(graph(spark, tables_dir).stage_rosters)


# ---- dashboard -----------------------------------------------------------------------------
# ``build`` serves these queries and the checks below from the tables of a finished build

def league_overview(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Per season: team count, mean runs and ERA (rounded) and best record, newest first."""
    return DB.league_overview(graph(spark, tables_dir, build=build).team_season_report)


def player_overview(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Per season: distinct players and qualified hitter and pitcher rows, newest first."""
    return DB.player_overview(graph(spark, tables_dir, build=build).player_season_report)


def approx_player_overview(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """As player_overview with an approximate distinct player count for very large data."""
    return DB.approx_player_overview(graph(spark, tables_dir, build=build).player_season_report)


def season_standings(spark: SparkSession, tables_dir: str, season: int = 2022, build: str | None = None) -> DataFrame:
    """One season's standings by wins."""
    return DB.season_standings(graph(spark, tables_dir, build=build).team_season_report, season)


def top_team_by_wins(spark: SparkSession, tables_dir: str, season: int = 2022, build: str | None = None) -> DataFrame:
    """The team with the most wins in one season."""
    return DB.top_team_by_wins(graph(spark, tables_dir, build=build).team_season_report, season)


def highest_scoring_team(spark: SparkSession, tables_dir: str, season: int = 2022, build: str | None = None) -> DataFrame:
    """The team that scored the most runs in one season."""
    return DB.highest_scoring_team(graph(spark, tables_dir, build=build).team_season_report, season)


def _season_report(g: ModelGraph, season: int) -> DataFrame:
    """The player report of one season; other seasons are left out before the facts are joined."""
    return R.player_season_report(*[f.where(F.col("season") == season) for f in (g.hitting_fact, g.pitching_fact)], g.cfg)


def top_hitters_by_ops(spark: SparkSession, tables_dir: str, season: int = 2022, k: int = 10, build: str | None = None) -> DataFrame:
    """One season's k best qualified hitters by OPS."""
    return DB.top_hitters_by_ops(_season_report(graph(spark, tables_dir, build=build), season), season, k)


def top_pitchers_by_era_plus(spark: SparkSession, tables_dir: str, season: int = 2022, k: int = 10, build: str | None = None) -> DataFrame:
    """One season's k best qualified pitchers by ERA+."""
    return DB.top_pitchers_by_era_plus(_season_report(graph(spark, tables_dir, build=build), season), season, k)


def standings_extent(spark: SparkSession, tables_dir: str, season: int = 2022, build: str | None = None) -> DataFrame:
    """Range of wins and losses in one season's standings."""
    return DB.standings_extent(graph(spark, tables_dir, build=build).team_season_report, season)


# ---- data checks ---------------------------------------------------------------------------

def _declared_checks(spark: SparkSession, tables_dir: str, checks: list[Q.Check], build: str | None) -> DataFrame:
    g = graph(spark, tables_dir, build=build)
    return Q.run_checks(checks, lambda name: g.raw if name == "roster_loads" else g.model(name))


def check_source_and_staging(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Declared checks of the raw table and staging, one row each with its failure count."""
    return _declared_checks(spark, tables_dir, Q.SOURCE_AND_STAGING_CHECKS, build)


def check_intermediate_models(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Declared checks of the three season models."""
    return _declared_checks(spark, tables_dir, Q.INTERMEDIATE_CHECKS, build)


def check_dimensions(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Declared checks of the four dimensions."""
    return _declared_checks(spark, tables_dir, Q.DIMENSION_CHECKS, build)


def check_hitting_fact(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Declared checks of the hitting fact."""
    return _declared_checks(spark, tables_dir, Q.HITTING_FACT_CHECKS, build)


def check_pitching_fielding_facts(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Declared checks of the pitching and fielding facts."""
    return _declared_checks(spark, tables_dir, Q.PITCHING_FIELDING_FACT_CHECKS, build)


def check_reports(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Declared checks of the player report, team report and league leaders."""
    return _declared_checks(spark, tables_dir, Q.REPORT_CHECKS, build)


def quality_report(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Build the models as tables, run all 69 checks over them and write the report as a table."""
    root = SK.shared_folder(spark)
    raw = raw_table(spark, tables_dir)
    g, run = B.build_models(raw, root, ModelConfig(as_of=as_of), register=False)
    report = Q.run_checks(Q.ALL_CHECKS, lambda name: raw if name == "roster_loads" else g.model(name))
    path = f"{run}/quality/quality_report"
    SK.write_table(report, path)
    return spark.read.parquet(path)


# ---- builds, extracts and audits -----------------------------------------------------------

def full_model_build(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Write all sixteen models by layer and report each model's row count."""
    return B.full_model_build(raw_table(spark, tables_dir), SK.shared_folder(spark), ModelConfig(as_of=as_of))


def export_reports(spark: SparkSession, tables_dir: str, build: str | None = None) -> DataFrame:
    """Write full extracts of the player and team season reports and count the rows read back."""
    g = graph(spark, tables_dir, build=build)
    folder = SK.new_run_folder(SK.shared_folder(spark), "exports")
    return SK.export_reports({"player_season_report": g.player_season_report,
                              "team_season_report": g.team_season_report}, folder)


def audit_batch_count(spark: SparkSession, tables_dir: str, team_id: int = 500, season: int = 2024) -> DataFrame:
    """Stored raw rows of one team-season batch."""
    return AU.audit_batch_count(raw_table(spark, tables_dir), team_id, season)


def audit_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the raw table and each landed feed."""
    tables = {"roster_loads": raw_table(spark, tables_dir), **feed_tables(spark, tables_dir)}
    return AU.audit_table_row_counts(tables)


def audit_season_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per season."""
    return AU.audit_season_counts(raw_table(spark, tables_dir))


def audit_latest_season_team_counts(spark: SparkSession, tables_dir: str, season: int = 2024) -> DataFrame:
    """Raw rows per team name in one season, largest first."""
    return AU.audit_latest_season_team_counts(raw_table(spark, tables_dir), season)


def preview_rosters(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """A small ordered sample of the raw table."""
    return AU.preview_rosters(raw_table(spark, tables_dir), n)


# ---- landed feeds and ingest ---------------------------------------------------------------

def parse_team_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active top-level teams per season from landed team listings."""
    return IN.parse_team_feed(feed_tables(spark, tables_dir)["team_feed"])


def parse_roster_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rostered player per team and season from landed rosters."""
    return IN.parse_roster_feed(feed_tables(spark, tables_dir)["roster_feed"])


def parse_person_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One biography per player and season from the latest person response."""
    return IN.parse_person_feed(feed_tables(spark, tables_dir)["person_feed"])


def parse_hitting_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest regular-season hitting line per player and season, leaves as text."""
    return IN.parse_hitting_feed(feed_tables(spark, tables_dir)["hitting_feed"])


def parse_pitching_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest regular-season pitching line per player and season, leaves as text."""
    return IN.parse_pitching_feed(feed_tables(spark, tables_dir)["pitching_feed"])


def parse_fielding_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main fielding position line per player and season, leaves as text."""
    return IN.parse_fielding_feed(feed_tables(spark, tables_dir)["fielding_feed"])


def load_feeds(feeds: dict[str, DataFrame], raw_path: str, load_time: _dt.datetime | None = None,
               only: DataFrame | None = None) -> DataFrame:
    """Append assembled rows to the raw table at ``raw_path``; count stored rows per loaded batch.

    ``only`` restricts the load to the (season, team_id) batches it lists.
    """
    spark = feeds["team_feed"].sparkSession
    load_time = load_time or _dt.datetime.now()
    rows = IN.assemble_from_feeds(feeds, load_time)
    append_rosters(rows if only is None else IN.of_batches(rows, only), raw_path)
    return IN.loaded_batch_counts(read_raw_table(spark, raw_path), load_time)


def ingest_landed_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed response into a new raw roster table and count rows per batch."""
    raw_path = SK.new_run_folder(SK.shared_folder(spark), "raw") + "/roster_loads"
    return load_feeds(feed_tables(spark, tables_dir), raw_path)


def resume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the team-season batches that a stopped load left out, and list them.

    The stored raw roster table stays as it is; the missing batches go to a
    new raw-table folder beside it.
    """
    feeds = feed_tables(spark, tables_dir)
    folder = SK.new_run_folder(SK.shared_folder(spark), "raw")
    SK.write_table(IN.pending_batches(IN.parse_team_feed(feeds["team_feed"]), feeds["roster_feed"],
                                      raw_table(spark, tables_dir)), f"{folder}/pending_batches")
    todo = spark.read.parquet(f"{folder}/pending_batches")
    load_feeds(feeds, f"{folder}/roster_loads", only=todo)
    return todo


def resume_load(feeds: dict[str, DataFrame], raw_path: str) -> DataFrame:
    """Load only the batches still missing from the raw table at ``raw_path``."""
    spark = feeds["team_feed"].sparkSession
    try:
        stored = read_raw_table(spark, raw_path)
    except AnalysisException:
        stored = spark.createDataFrame([], RAW_SCHEMA)
    todo = IN.pending_batches(IN.parse_team_feed(feeds["team_feed"]), feeds["roster_feed"], stored)
    return load_feeds(feeds, raw_path, only=todo)


def validate_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable responses of all feeds; each feed's failures are written to a quarantine folder."""
    feeds = feed_tables(spark, tables_dir)
    folder = SK.new_run_folder(SK.shared_folder(spark), "quarantine")
    SK.write_tables({f"{folder}/{name}": IN.unreadable_responses(name, df) for name, df in feeds.items()})
    parts = [spark.read.parquet(f"{folder}/{name}").selectExpr(f"'{name}' AS feed", "response_id", "reason")
             for name in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- streams -------------------------------------------------------------------------------

def stream_ingest_landed_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream over the landed feeds until all present input is processed."""
    from dugout.streaming import ingest as SI

    root = SI.new_stream_root(SK.shared_folder(spark))
    q = SI.start_stream_ingest(spark, tables_dir, root, f"{root}/_checkpoint", suffix=".parquet")
    q.awaitTermination()
    return SI.stored_batch_counts(spark, root)


def stream_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the audit stream over the raw roster table until all present files are counted."""
    from dugout.streaming import load_audit as LA

    root = SK.new_run_folder(SK.shared_folder(spark), "load-audit")
    q = LA.start_load_audit(spark, f"{tables_dir}/roster_loads.parquet", f"{root}/snapshots", f"{root}/_checkpoint")
    q.awaitTermination()
    return LA.latest_counts(spark, f"{root}/snapshots")
