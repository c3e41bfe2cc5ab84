"""Dashboard queries over the player and team season reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.rounding import round_half_away

# Relative standard deviation asked of the HyperLogLog++ sketch: 0.5 % keeps
# the estimate well inside 2 % of the exact distinct count.
APPROX_RSD = 0.005


def _agg(df: DataFrame, keys: list[str], exprs: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(e) for e in exprs])


def league_overview(team_report: DataFrame) -> DataFrame:
    """Per season: distinct teams, mean runs (1 decimal), mean ERA (2 decimals), best record.

    Means are rounded half away from zero on their exact binary value.
    """
    agg = _agg(team_report, ["season"], [
        "count(DISTINCT team_id) AS total_teams", "avg(team_runs_scored) AS _runs", "avg(team_era) AS _era",
        "max(team_wins) AS best_record"])
    return agg.selectExpr(
        "season", "total_teams",
        f"{round_half_away('_runs', 1)} AS avg_runs_per_team",
        f"{round_half_away('_era', 2)} AS avg_team_era",
        "best_record",
    ).orderBy(F.desc_nulls_last("season"))


def _overview(player_report: DataFrame, players: str) -> DataFrame:
    return _agg(player_report, ["season"], [
        players,
        "count_if(is_qualified_hitter) AS qualified_hitters",
        "count_if(is_qualified_pitcher) AS qualified_pitchers",
    ]).orderBy(F.desc_nulls_last("season"))


def player_overview(player_report: DataFrame) -> DataFrame:
    """Per season: distinct players and qualified hitter / pitcher rows (NULL counts as not)."""
    return _overview(player_report, "count(DISTINCT player_id) AS total_players")


def approx_player_overview(player_report: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """As :func:`player_overview` with a HyperLogLog++ estimate of distinct players.

    The sketch is merged map-side, so the distinct count needs no shuffle of
    player ids and its memory is fixed per season.
    """
    return _overview(player_report,
                     f"CAST(approx_count_distinct(player_id, {rsd}) AS DOUBLE) AS total_players_estimate")


def season_standings(team_report: DataFrame, season: int = 2022) -> DataFrame:
    """One season's standings by wins, NULL wins last."""
    return (team_report.where(F.col("season") == season)
            .select("team_name", "team_wins", "team_losses", "team_win_pct", "team_runs_scored", "team_era",
                    "run_differential")
            .orderBy(F.desc_nulls_last("team_wins")))


def _top1(team_report: DataFrame, season: int, value: str) -> DataFrame:
    return (team_report.where((F.col("season") == season) & F.col(value).isNotNull())
            .orderBy(F.desc(value), F.asc("team_name"))
            .select("team_name", value).limit(1))


def top_team_by_wins(team_report: DataFrame, season: int = 2022) -> DataFrame:
    """The team with the most wins in the season (a top-1 report)."""
    return _top1(team_report, season, "team_wins")


def highest_scoring_team(team_report: DataFrame, season: int = 2022) -> DataFrame:
    """The team with the most runs scored in the season (a top-1 report)."""
    return _top1(team_report, season, "team_runs_scored")


def top_hitters_by_ops(player_report: DataFrame, season: int = 2022, k: int = 10) -> DataFrame:
    """The season's k best qualified hitters by OPS (a top-k report, planned as a per-task top-k)."""
    return (player_report.where((F.col("season") == season) & F.col("is_qualified_hitter"))
            .orderBy(F.desc_nulls_last("hitting_ops"), F.asc("player_id"), F.asc("team_name"))
            .select("player_name", "team_name", "primary_position_name", "hitting_games", "hitting_avg",
                    "hitting_hr", "hitting_rbi", "hitting_ops", "ops_plus", "woba")
            .limit(k))


def top_pitchers_by_era_plus(player_report: DataFrame, season: int = 2022, k: int = 10) -> DataFrame:
    """The season's k best qualified pitchers by ERA+ (a top-k report)."""
    return (player_report.where((F.col("season") == season) & F.col("is_qualified_pitcher"))
            .orderBy(F.desc_nulls_last("era_plus"), F.asc("player_id"), F.asc("team_name"))
            .select("player_name", "team_name", "pitcher_role", "pitching_games", "pitching_ip",
                    "pitching_era", "era_plus", "pitching_wins", "pitching_sv", "fip")
            .limit(k))


def standings_extent(team_report: DataFrame, season: int = 2022) -> DataFrame:
    """Range of wins and losses in one season's standings (one row, NULLs when empty)."""
    return team_report.where(F.col("season") == season).agg(
        *[F.expr(e) for e in ("min(team_wins) AS min_wins", "max(team_wins) AS max_wins",
                              "min(team_losses) AS min_losses", "max(team_losses) AS max_losses")])
