"""Player and leaderboard reports built over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.functions.audit import audit_columns

_KEYS = ["player_id", "team_id", "season"]
_IDENTITY = ["player_name", "team_name", "primary_position_code", "primary_position_name"]


def primary_skill(hq: str, pq: str) -> str:
    """Hitter / Pitcher / Two-Way from the two flags with SQL three-valued logic, else Bench/Utility."""
    return (f"CASE WHEN {hq} AND NOT {pq} THEN 'Hitter' WHEN {pq} AND NOT {hq} THEN 'Pitcher' "
            f"WHEN {hq} AND {pq} THEN 'Two-Way' ELSE 'Bench/Utility' END")


_PLAYER_TYPE = ("CASE WHEN has_h AND has_p THEN 'Two-Way Player' WHEN has_h THEN 'Position Player' "
                "WHEN has_p THEN 'Pitcher' ELSE 'Unknown' END")

_HITTING_SIDE = ["hitting_games", "hitting_ab", "hitting_pa", "hitting_avg", "hitting_obp", "hitting_slg",
                 "hitting_ops", "ops_plus", "hitting_hr", "hitting_rbi", "hitting_sb", "iso",
                 "babip AS hitting_babip", "bb_k_ratio AS hitting_bb_k_ratio", "woba", "is_qualified_hitter"]
_PITCHING_SIDE = ["pitching_games", "pitching_gs", "pitching_ip", "pitching_era", "pitching_whip", "era_plus",
                  "pitching_wins", "pitching_losses", "pitching_sv", "fip", "k_bb_ratio AS pitching_k_bb_ratio",
                  "pitcher_role", "is_qualified_pitcher"]


def _out_name(expr: str) -> str:
    return expr.split(" AS ")[-1]


def _combined(hitting_fact: DataFrame, pitching_fact: DataFrame) -> DataFrame:
    h = hitting_fact.selectExpr(*_KEYS, *[f"{c} AS h_{c}" for c in _IDENTITY], *_HITTING_SIDE, "true AS has_h")
    p = pitching_fact.selectExpr(*_KEYS, *[f"{c} AS p_{c}" for c in _IDENTITY], *_PITCHING_SIDE, "true AS has_p")
    # a full outer join on the three key names coalesces them; every matching pair is a row,
    # and the side flag of a missing side is NULL, which CASE reads as not present
    return h.join(p, _KEYS, "full_outer")


def player_season_report(hitting_fact: DataFrame, pitching_fact: DataFrame,
                         cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Hitting and pitching side by side per (player, team, season) with player type and primary skill.

    A missing side leaves its qualification flag NULL, and NULL propagates:
    a qualified hitter with no pitching row is ``Bench/Utility``.  The join is
    sort-merge on the three keys; none of them is heavily repeated.
    """
    j = _combined(hitting_fact, pitching_fact)
    return j.selectExpr(
        *_KEYS,
        *[f"coalesce(h_{c}, p_{c}) AS {c}" for c in _IDENTITY],
        *[_out_name(c) for c in _HITTING_SIDE],
        *[_out_name(c) for c in _PITCHING_SIDE],
        f"{_PLAYER_TYPE} AS player_type",
        f"{primary_skill('is_qualified_hitter', 'is_qualified_pitcher')} AS primary_skill",
        *audit_columns(cfg, updated=False))


def player_season_report_null_as_false(hitting_fact: DataFrame, pitching_fact: DataFrame) -> DataFrame:
    """Variant classification that reads a missing side's qualification as false."""
    j = _combined(hitting_fact, pitching_fact)
    hq, pq = "coalesce(is_qualified_hitter, false)", "coalesce(is_qualified_pitcher, false)"
    return j.selectExpr(*_KEYS, f"{_PLAYER_TYPE} AS player_type", f"{primary_skill(hq, pq)} AS primary_skill")


def _leaders(fact: DataFrame, categories: list[tuple[str, str, str | None, bool]]) -> DataFrame:
    """Per season, the best value of each category and who has it; NULL values never compete.

    ``categories`` lists (category, column, qualifying flag or None, highest
    wins).  The best numbers come from a plain hash aggregate; only the rows
    that hold one of them are then searched for names, where they lie.  Among
    equals, the last name wins a highest value and the first name a lowest.
    """
    value = {cat: f"CASE WHEN {flag} THEN {col} END" if flag else col for cat, col, flag, _ in categories}
    best = fact.groupBy("season").agg(*[F.expr(f"{'max' if high else 'min'}({value[cat]}) AS {cat}_value")
                                        for cat, _, _, high in categories]).withColumnRenamed("season", "of_season")
    holds = {cat: f"{value[cat]} = {cat}_value" for cat in value}
    named = (fact.join(F.broadcast(best), F.expr("season <=> of_season")).where(" OR ".join(f"({h})" for h in holds.values()))
             .groupBy("season").agg(*[F.expr(f"{'max' if high else 'min'}(CASE WHEN {holds[cat]} THEN struct(player_name) END)"
                                             f".player_name AS {cat}_leader") for cat, _, _, high in categories]))
    return (best.join(named, F.expr("season <=> of_season"), "left")
            .selectExpr("of_season AS season", *[f"{cat}_{part}" for cat in value for part in ("leader", "value")]))


_HITTING_CATS = [  # (category, column, qualified only)
    ("batting_avg", "hitting_avg", True), ("home_run", "hitting_hr", False), ("rbi", "hitting_rbi", False),
    ("stolen_base", "hitting_sb", False), ("ops", "hitting_ops", True), ("woba", "woba", True),
]
_PITCHING_CATS = [  # (category, column, qualified only, highest wins)
    ("era", "pitching_era", True, False), ("whip", "pitching_whip", True, False), ("fip", "fip", True, False),
    ("wins", "pitching_wins", False, True), ("saves", "pitching_sv", False, True),
    ("strikeout", "pitching_so", False, True),
]


def hitting_leaders(hitting_fact: DataFrame) -> DataFrame:
    """Per season, the highest AVG, OPS, wOBA (qualified) and HR, RBI, SB (everyone)."""
    return _leaders(hitting_fact, [(cat, col, "is_qualified_hitter" if q else None, True) for cat, col, q in _HITTING_CATS])


def pitching_leaders(pitching_fact: DataFrame) -> DataFrame:
    """Per season, the lowest ERA, WHIP, FIP (qualified) and most wins, saves, strikeouts (everyone)."""
    return _leaders(pitching_fact, [(cat, col, "is_qualified_pitcher" if q else None, high) for cat, col, q, high in _PITCHING_CATS])


_LEAGUE_ORDER = ["batting_avg", "home_run", "rbi", "stolen_base", "ops", "woba",
                 "era", "wins", "saves", "strikeout", "whip", "fip"]


def league_leaders(hitting_fact: DataFrame, pitching_fact: DataFrame,
                   cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """One leaderboard row per season having both hitting and pitching rows, by season ascending."""
    j = hitting_leaders(hitting_fact).join(pitching_leaders(pitching_fact), "season")
    cols = [f"{cat}_{part}" for cat in _LEAGUE_ORDER for part in ("leader", "value")]
    return j.selectExpr("season", *cols, *audit_columns(cfg)).orderBy(F.asc_nulls_last("season"))


def seasons_with_true_leaders(leaders: DataFrame, hitting_fact: DataFrame, pitching_fact: DataFrame) -> DataFrame:
    """Seasons of ``leaders`` whose named players still have the values given; who leads a tie doesn't matter."""
    out = leaders.select("season")
    for fact, categories in ((hitting_fact, _HITTING_CATS), (pitching_fact, _PITCHING_CATS)):
        cats = {cat: col for cat, col, *_ in categories}
        named = leaders.selectExpr("season", *[f"{cat}_{part}" for cat in cats for part in ("leader", "value")])
        has = [f"bool_or({cat}_value IS NULL OR (player_name <=> {cat}_leader AND {col} = {cat}_value)) AS {cat}" for cat, col in cats.items()]
        found = fact.join(F.broadcast(named), "season").groupBy("season").agg(*[F.expr(h) for h in has])  # a row for each season
        out = out.join(found.where(" AND ".join(cats)).select("season"), "season", "left_semi")
    return out
