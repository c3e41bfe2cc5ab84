"""Stored rosters against the landed responses: which players disagree, and how."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.staging import stage_rosters

KEY = ["season", "team_id", "player_id"]
GROUPS = ["hitting", "pitching", "fielding"]


def _lines(staged: DataFrame, group: str) -> str:
    """A group's whole-number stats as one text; NULL differs from 0."""
    counts = [c for c, kind in staged.dtypes if c.startswith(f"{group}_") and kind == "int"]
    return "concat_ws(',', " + ", ".join(f"coalesce(CAST({c} AS STRING), '-')" for c in counts) + f") AS {group}"


def _latest_lines(staged: DataFrame) -> DataFrame:
    """The distinct stat lines of each player, team and season in its latest load."""
    rows = staged.selectExpr(*KEY, "loaded_timestamp AS loaded", *[_lines(staged, g) for g in GROUPS])
    found = rows.groupBy(*KEY).agg(F.expr(f"collect_set(struct(loaded, {', '.join(GROUPS)})) AS lines"))
    return found.selectExpr(*KEY, "filter(lines, x -> x.loaded <=> array_max(lines).loaded) AS lines")


def reconcile_rosters(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Players whose stored season no longer matches what landed.

    Both are raw 80-column rows.  Only team-season batches that both have are
    compared.  A player is ``missing`` (only landed), ``extra`` (only stored)
    or ``changed``: in hitting, pitching or fielding, no landed row agrees with
    any stored row of the latest load in all whole-number stats.
    """
    new, old = (_latest_lines(stage_rosters(raw)) for raw in (landed, stored))
    batches = [side.select("season", "team_id").distinct() for side in (new, old)]
    both = batches[0].join(batches[1], ["season", "team_id"])
    pairs = new.withColumnRenamed("lines", "landed").join(old.withColumnRenamed("lines", "stored"), KEY, "full_outer")
    differs = [f"NOT arrays_overlap(transform(landed, x -> x.{g}), transform(stored, x -> x.{g})) AS {g}_differs" for g in GROUPS]
    status = "CASE WHEN stored IS NULL THEN 'missing' WHEN landed IS NULL THEN 'extra' ELSE 'changed' END AS status"
    return (pairs.selectExpr(*KEY, status, *differs)
            .where("status <> 'changed' OR " + " OR ".join(f"{g}_differs" for g in GROUPS))
            .join(both, ["season", "team_id"], "left_semi").select(*KEY, "status", *[f"{g}_differs" for g in GROUPS]))
