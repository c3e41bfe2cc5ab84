"""Team-season summaries and the team season report.

Sums are taken once per column and the rates are projected from the sums
(``sum(a) + sum(b)`` is not ``sum(a + b)`` under NULLs).  Partial aggregation
runs map-side, so a team holding a large share of the rows is reduced before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.functions import metrics as M
from dugout.functions.audit import audit_columns
from dugout.functions.casts import div

_TEAM_KEYS = ["team_id", "season", "team_name", "season_status"]

# player column -> team total column
_HITTING_SUMS = [
    ("hitting_games", "team_hitting_games"), ("hitting_ab", "team_at_bats"),
    ("hitting_pa", "team_plate_appearances"), ("hitting_runs", "team_runs_scored"),
    ("hitting_hits", "team_hits"), ("hitting_singles", "team_singles"), ("hitting_doubles", "team_doubles"),
    ("hitting_triples", "team_triples"), ("hitting_hr", "team_home_runs"), ("hitting_rbi", "team_rbis"),
    ("hitting_bb", "team_walks"), ("hitting_so", "team_strikeouts"), ("hitting_sb", "team_stolen_bases"),
    ("hitting_cs", "team_caught_stealing"), ("hitting_hbp", "team_hit_by_pitch"),
    ("hitting_tb", "team_total_bases"),
]

_PITCHING_SUMS = [
    ("pitching_games", "team_pitching_games"), ("pitching_gs", "team_games_started"),
    ("pitching_ip", "team_innings_pitched"), ("pitching_wins", "team_wins"),
    ("pitching_losses", "team_losses"), ("pitching_sv", "team_saves"), ("pitching_holds", "team_holds"),
    ("pitching_hits", "team_hits_allowed"), ("pitching_runs", "team_runs_allowed"),
    ("pitching_er", "team_earned_runs_allowed"), ("pitching_hr", "team_hr_allowed"),
    ("pitching_bb", "team_walks_allowed"), ("pitching_so", "team_strikeouts_recorded"),
]


def _agg(df: DataFrame, keys: list[str], exprs: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(e) for e in exprs])


def team_hitting_summary(hitting_fact: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Team-season hitting totals, batting rates and hitter counts (fan-out rows count)."""
    agg = _agg(hitting_fact, _TEAM_KEYS,
               [f"CAST(sum({src}) AS BIGINT) AS {dst}" for src, dst in _HITTING_SUMS]
               + ["count(DISTINCT player_id) AS total_hitters_used",
                  "count_if(is_qualified_hitter) AS qualified_hitters"])
    obp = div("team_hits + team_walks + team_hit_by_pitch", "team_plate_appearances")
    slg = div("team_total_bases", "team_at_bats")
    return agg.selectExpr(
        *_TEAM_KEYS, *[dst for _, dst in _HITTING_SUMS],
        f"{div('team_hits', 'team_at_bats')} AS team_batting_avg",
        f"{obp} AS team_obp",
        f"{slg} AS team_slg",
        f"({obp} + {slg}) AS team_ops",
        f"{div('team_strikeouts', 'team_plate_appearances')} AS team_strikeout_rate",
        f"{div('team_walks', 'team_plate_appearances')} AS team_walk_rate",
        f"{div('team_doubles + team_triples + team_home_runs', 'team_hits')} AS team_xbh_rate",
        "total_hitters_used", "qualified_hitters",
        *audit_columns(cfg))


def team_pitching_summary(pitching_fact: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Team-season pitching totals, ERA, WHIP, per-nine rates, record and staff counts."""
    # innings are fixed-precision text read as DOUBLE; summing them as DECIMAL keeps the total exact, so
    # team ERA and WHIP do not depend on the order rows meet in partitions
    sums = [f"CAST(sum(CAST({src} AS DECIMAL(20, 6))) AS DOUBLE) AS {dst}" if src == "pitching_ip"
            else f"CAST(sum({src}) AS BIGINT) AS {dst}" for src, dst in _PITCHING_SUMS]
    agg = _agg(pitching_fact, _TEAM_KEYS, sums + [
        "count(DISTINCT player_id) AS total_pitchers_used",
        "count_if(is_qualified_pitcher) AS qualified_pitchers",
        "count_if(pitcher_role = 'Starter') AS starters_used",
        "count_if(pitcher_role = 'Closer') AS closers_used",
        "count_if(pitcher_role = 'Reliever') AS relievers_used"])
    ip = "team_innings_pitched"
    return agg.selectExpr(
        *_TEAM_KEYS, *[dst for _, dst in _PITCHING_SUMS],
        f"{div('team_earned_runs_allowed * 9', ip)} AS team_era",
        f"{div('team_hits_allowed + team_walks_allowed', ip)} AS team_whip",
        f"{div('team_strikeouts_recorded * 9', ip)} AS team_k_per_9",
        f"{div('team_walks_allowed * 9', ip)} AS team_bb_per_9",
        f"{div('team_hr_allowed * 9', ip)} AS team_hr_per_9",
        f"{div('team_wins', 'team_wins + team_losses')} AS team_win_pct",
        "total_pitchers_used", "qualified_pitchers", "starters_used", "closers_used", "relievers_used",
        *audit_columns(cfg))


def team_season_report(teams: DataFrame, hitting_summary: DataFrame, pitching_summary: DataFrame,
                       cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Standings with run differential and Pythagorean expectation.

    The team dimension joins hitting on team_id only and pitching on
    (team_id, hitting season), so a renamed team multiplies rows; a
    team-season missing either summary is absent.
    """
    t = teams.select("team_id", "team_name")
    h = hitting_summary.select(
        "team_id", "season", "season_status", "team_runs_scored", "team_hits", "team_home_runs",
        "team_stolen_bases", "team_batting_avg", "team_obp", "team_slg", "team_ops", "team_strikeout_rate",
        "team_walk_rate", "total_hitters_used", "qualified_hitters")
    p = pitching_summary.select(
        "team_id", "season", "team_wins", "team_losses", "team_win_pct", "team_runs_allowed", "team_era",
        "team_whip", "team_k_per_9", "team_bb_per_9", "team_hr_per_9", "team_saves", "total_pitchers_used",
        "qualified_pitchers", "starters_used", "closers_used", "relievers_used")
    j = t.join(h, "team_id").join(p, ["team_id", "season"])
    rs, ra, g = "team_runs_scored", "team_runs_allowed", cfg.season_games
    return j.selectExpr(
        "team_id", "team_name", "season", "season_status",
        "team_wins", "team_losses", "team_win_pct", "team_runs_scored", "team_hits", "team_home_runs",
        "team_stolen_bases", "team_batting_avg", "team_obp", "team_slg", "team_ops", "team_strikeout_rate",
        "team_walk_rate", "team_runs_allowed", "team_era", "team_whip", "team_k_per_9", "team_bb_per_9",
        "team_hr_per_9", "team_saves",
        f"{M.run_differential(rs, ra)} AS run_differential",
        f"{M.pythagorean_win_pct(rs, ra)} AS pythagorean_win_pct",
        f"{M.expected_wins(rs, ra, g)} AS expected_wins",
        f"{M.win_luck('team_wins', rs, ra, g)} AS win_luck",
        "total_hitters_used", "qualified_hitters", "total_pitchers_used", "qualified_pitchers",
        "starters_used", "closers_used", "relievers_used",
        *audit_columns(cfg))
