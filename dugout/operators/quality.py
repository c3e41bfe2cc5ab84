"""Declarative data checks and the quality report.

A check never filters model rows; it counts violations:

* ``not_null``            rows where the column is NULL
* ``unique``              distinct non-NULL values occurring more than once
* ``unique_combination``  distinct combinations occurring more than once
* ``accepted_values``     distinct non-NULL values outside the list
* ``relationships``       rows whose non-NULL value is missing from the parent column
* ``between``             rows whose non-NULL value lies outside the inclusive range

Row-level checks of one model (not_null, between, accepted_values) share a
single conditional aggregate, so each model is scanned once for them; the
grouped checks add one aggregate or anti join each.  All branches are planned
as one job whose result has one row per declared check, zero failures included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import sql_str


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check_name: str
    values: tuple[str, ...] = ()
    lo: float | None = None
    hi: float | None = None
    parent: tuple[str, str] | None = None  # (model, column)

    @property
    def columns(self) -> list[str]:
        return self.column.split(",")


def not_null(model: str, column: str) -> Check:
    return Check(model, column, "not_null")


def unique(model: str, column: str) -> Check:
    return Check(model, column, "unique")


def unique_combination(model: str, columns: Sequence[str]) -> Check:
    return Check(model, ",".join(columns), "unique_combination")


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    return Check(model, column, "accepted_values", values=tuple(values))


def relationships(model: str, column: str, parent_model: str, parent_column: str) -> Check:
    return Check(model, column, "relationships", parent=(parent_model, parent_column))


def between(model: str, column: str, lo: float, hi: float) -> Check:
    return Check(model, column, "between", lo=lo, hi=hi)


PITCHER_ROLES = ("Starter", "Closer", "Reliever")
POSITION_TYPES = ("Pitcher", "Catcher", "Infield", "Outfield", "Designated Hitter", "Unknown")
POSITION_GROUPS = ("Pitcher", "Catcher", "Infield", "Outfield", "Designated Hitter", "Other")

SOURCE_AND_STAGING_CHECKS = [
    not_null("roster_loads", "PLAYER_ID"), not_null("roster_loads", "TEAM_ID"), not_null("roster_loads", "SEASON"),
    unique_combination("stage_rosters", ["player_id", "team_id", "season"]),
    not_null("stage_rosters", "player_id"), not_null("stage_rosters", "team_id"),
    not_null("stage_rosters", "season"),
    between("stage_rosters", "season", 2020, 2024), between("stage_rosters", "hitting_avg", 0, 1),
]

INTERMEDIATE_CHECKS = [
    not_null("hitting_seasons", "player_team_season_key"), unique("hitting_seasons", "player_team_season_key"),
    between("hitting_seasons", "hitting_pa", 0, 800),
    not_null("pitching_seasons", "player_team_season_key"), unique("pitching_seasons", "player_team_season_key"),
    between("pitching_seasons", "pitching_ip", 0, 300),
    accepted_values("pitching_seasons", "pitcher_role", PITCHER_ROLES),
    not_null("fielding_seasons", "player_team_season_position_key"),
    unique("fielding_seasons", "player_team_season_position_key"),
    between("fielding_seasons", "fielding_games", 1, 162),
    accepted_values("fielding_seasons", "position_type", POSITION_TYPES),
]

DIMENSION_CHECKS = [
    not_null("player_dimension", "player_id"), unique("player_dimension", "player_id"),
    not_null("player_dimension", "full_name"),
    accepted_values("player_dimension", "player_status", ("Active", "Retired")),
    not_null("team_dimension", "team_id"), unique("team_dimension", "team_id"),
    not_null("team_dimension", "team_name"),
    not_null("season_dimension", "season"), unique("season_dimension", "season"),
    accepted_values("season_dimension", "season_status", ("Completed", "Current", "Future")),
    not_null("position_dimension", "position_code"), unique("position_dimension", "position_code"),
    accepted_values("position_dimension", "position_group", POSITION_GROUPS),
]

HITTING_FACT_CHECKS = [
    not_null("hitting_fact", "player_team_season_key"), unique("hitting_fact", "player_team_season_key"),
    not_null("hitting_fact", "player_id"),
    relationships("hitting_fact", "player_id", "player_dimension", "player_id"),
    not_null("hitting_fact", "team_id"),
    relationships("hitting_fact", "team_id", "team_dimension", "team_id"),
    not_null("hitting_fact", "season"),
    relationships("hitting_fact", "season", "season_dimension", "season"),
    between("hitting_fact", "hitting_avg", 0, 1), between("hitting_fact", "hitting_ops", 0, 3),
    between("hitting_fact", "ops_plus", 0, 300),
]

PITCHING_FIELDING_FACT_CHECKS = [
    not_null("pitching_fact", "player_team_season_key"), unique("pitching_fact", "player_team_season_key"),
    not_null("pitching_fact", "player_id"),
    relationships("pitching_fact", "player_id", "player_dimension", "player_id"),
    between("pitching_fact", "pitching_era", 0, 15), between("pitching_fact", "pitching_whip", 0, 5),
    between("pitching_fact", "era_plus", 0, 300),
    accepted_values("pitching_fact", "pitcher_role", PITCHER_ROLES),
    not_null("fielding_fact", "player_team_season_position_key"),
    unique("fielding_fact", "player_team_season_position_key"),
    not_null("fielding_fact", "player_id"),
    relationships("fielding_fact", "player_id", "player_dimension", "player_id"),
    between("fielding_fact", "fielding_percentage", 0.8, 1), between("fielding_fact", "range_factor_per_game", 0, 20),
    accepted_values("fielding_fact", "position_type", POSITION_TYPES),
]

REPORT_CHECKS = [
    not_null("player_season_report", "player_id"),
    accepted_values("player_season_report", "player_type", ("Two-Way Player", "Position Player", "Pitcher", "Unknown")),
    accepted_values("player_season_report", "primary_skill", ("Hitter", "Pitcher", "Two-Way", "Bench/Utility")),
    not_null("team_season_report", "team_id"), not_null("team_season_report", "season"),
    between("team_season_report", "team_win_pct", 0, 1),
    between("team_season_report", "pythagorean_win_pct", 0, 1),
    not_null("league_leaders", "season"), unique("league_leaders", "season"),
    between("league_leaders", "batting_avg_value", 0.2, 0.5),
]

ALL_CHECKS = (SOURCE_AND_STAGING_CHECKS + INTERMEDIATE_CHECKS + DIMENSION_CHECKS + HITTING_FACT_CHECKS
              + PITCHING_FIELDING_FACT_CHECKS + REPORT_CHECKS)

_ROW_LEVEL = {"not_null", "between", "accepted_values"}


def _row_level_failures(c: Check) -> str:
    v = c.column
    if c.check_name == "not_null":
        return f"count_if({v} IS NULL)"
    if c.check_name == "between":
        return f"count_if({v} IS NOT NULL AND NOT ({v} BETWEEN {c.lo!r} AND {c.hi!r}))"
    listed = ", ".join(sql_str(x) for x in c.values)
    return f"count(DISTINCT CASE WHEN {v} IS NOT NULL AND {v} NOT IN ({listed}) THEN {v} END)"


def _grouped_failures(c: Check, df: DataFrame, model: Callable[[str], DataFrame]) -> DataFrame:
    if c.check_name == "unique":
        repeated = df.where(f"{c.column} IS NOT NULL").groupBy(c.column).count().where("count > 1")
    elif c.check_name == "unique_combination":
        repeated = df.groupBy(*c.columns).count().where("count > 1")
    elif c.check_name == "relationships":
        pm, pc = c.parent
        keys = model(pm).selectExpr(f"{pc} AS {c.column}").distinct()
        repeated = df.where(f"{c.column} IS NOT NULL").join(keys, c.column, "left_anti")
    else:
        raise ValueError(f"unknown check {c.check_name}")
    return repeated.agg(F.expr("count(1) AS failures"))


def run_checks(checks: Sequence[Check], model: Callable[[str], DataFrame]) -> DataFrame:
    """Evaluate ``checks`` against models looked up by name; one row per check."""
    parts: list[DataFrame] = []
    order = {c: i for i, c in enumerate(checks)}
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for name, cs in by_model.items():
        df = model(name)
        row_level = [c for c in cs if c.check_name in _ROW_LEVEL]
        if row_level:
            agg = df.agg(*[F.expr(f"{_row_level_failures(c)} AS f{i}") for i, c in enumerate(row_level)])
            rows = ", ".join(
                f"struct({order[c]} AS i, {sql_str(c.model)} AS model, {sql_str(c.column)} AS column_name, "
                f"{sql_str(c.check_name)} AS check_name, CAST(f{i} AS BIGINT) AS failures)"
                for i, c in enumerate(row_level))
            parts.append(agg.selectExpr(f"inline(array({rows}))"))
        for c in cs:
            if c.check_name not in _ROW_LEVEL:
                parts.append(_grouped_failures(c, df, model).selectExpr(
                    f"{order[c]} AS i", f"{sql_str(c.model)} AS model", f"{sql_str(c.column)} AS column_name",
                    f"{sql_str(c.check_name)} AS check_name", "CAST(failures AS BIGINT) AS failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("i").drop("i")
