"""Conformed dimensions: players, teams, seasons and positions.

All of them are grouped aggregates, so a hot key (one team holding a large
share of the rows, or a player loaded many times) is reduced map-side before
the shuffle.  The latest record of a key is taken with ``max(struct(...))``
inside the aggregate rather than a window, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.functions.audit import audit_columns
from dugout.functions.casts import to_int
from dugout.functions.positions import position_group, position_sort_order

_BIO = ["first_name", "last_name", "full_name", "birth_date", "birth_city", "birth_state", "birth_country",
        "height", "weight", "bats", "throws", "debut_date", "primary_position_code", "primary_position_name"]

_CAREER = [
    "min(season) AS career_first_season",
    "max(season) AS career_last_season",
    "count(DISTINCT season) AS seasons_played",
    "count(DISTINCT team_id) AS teams_played_for",
]


def latest(*payload: str) -> str:
    """Aggregate picking the latest row: latest season, then load time, then the payload as tie-break."""
    return f"max(struct(season, loaded_timestamp, {', '.join(payload)}))"


def _agg(df: DataFrame, keys: list[str], exprs: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(e) for e in exprs])


def latest_player_record(stg: DataFrame) -> DataFrame:
    """Each player's most recent roster row: latest season, then latest load time."""
    agg = _agg(stg.where("player_id IS NOT NULL"), ["player_id"],
               [f"{latest('team_id', 'full_name', 'primary_position_code')} AS r"])
    return agg.selectExpr("player_id", "r.season AS latest_season", "r.team_id AS team_id",
                          "r.loaded_timestamp AS loaded_timestamp", "r.full_name AS full_name",
                          "r.primary_position_code AS primary_position_code")


def career_summary(stg: DataFrame) -> DataFrame:
    """Per player: first and last season, distinct seasons and distinct teams."""
    return _agg(stg.where("player_id IS NOT NULL"), ["player_id"], _CAREER)


def player_dimension(stg: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Latest biography, career span and Active/Retired status, one row per player.

    Distinct seasons and teams are counted on the ids alone, so the wide
    biography rows are read once and not multiplied.
    """
    agg = _agg(stg.where("player_id IS NOT NULL"), ["player_id"], [f"{latest(*_BIO)} AS r"]).join(career_summary(stg), "player_id")
    bio = [f"{to_int('r.weight')} AS weight" if c == "weight" else f"r.{c} AS {c}" for c in _BIO]
    status = f"CASE WHEN {cfg.as_of_year} - career_last_season <= 1 THEN 'Active' ELSE 'Retired' END"
    return agg.selectExpr(
        "player_id", *bio,
        "career_first_season", "career_last_season", "seasons_played", "teams_played_for",
        f"{status} AS player_status",
        *audit_columns(cfg))


def team_history(stg: DataFrame) -> DataFrame:
    """Per team id: first and last season in the data; names play no part."""
    return _agg(stg.where("team_id IS NOT NULL"), ["team_id"],
                ["min(season) AS first_season_in_data", "max(season) AS last_season_in_data"])


def team_dimension(stg: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """One row per distinct (team_id, team_name): a renamed team has several rows.

    The season span covers all rows of the team id whatever the name; it is
    taken over the small per-name aggregate with a window on team_id.
    """
    per_name = _agg(stg.where("team_id IS NOT NULL"), ["team_id", "team_name"],
                    ["min(season) AS lo", "max(season) AS hi"])
    w = Window.partitionBy("team_id")
    return per_name.select(
        "team_id", "team_name",
        F.min("lo").over(w).alias("first_season_in_data"),
        F.max("hi").over(w).alias("last_season_in_data"),
        *[F.expr(e) for e in audit_columns(cfg)])


def team_dimension_latest_name(stg: DataFrame) -> DataFrame:
    """One row per team id, keeping the name of its latest row (latest season, then load time)."""
    agg = _agg(stg.where("team_id IS NOT NULL"), ["team_id"],
               [f"{latest('team_name')} AS r", "min(season) AS first_season_in_data",
                "max(season) AS last_season_in_data"])
    return agg.selectExpr("team_id", "r.team_name AS team_name", "first_season_in_data", "last_season_in_data")


def season_dimension(stg: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Distinct seasons with name, Completed/Current/Future status and decade."""
    y = cfg.as_of_year
    return (stg.where("season IS NOT NULL").select("season").distinct()
            .selectExpr(
                "season", "season AS season_year",
                "concat('MLB ', CAST(season AS STRING), ' Season') AS season_name",
                f"CASE WHEN season < {y} THEN 'Completed' WHEN season = {y} THEN 'Current' "
                "ELSE 'Future' END AS season_status",
                "CAST(season - season % 10 AS INT) AS decade",
                *audit_columns(cfg)))


def fielding_only_positions(stg: DataFrame) -> DataFrame:
    """Fielding position codes that never appear as a roster position code (exact compare)."""
    fielded = stg.where("fielding_position IS NOT NULL").selectExpr("fielding_position AS position_code").distinct()
    rostered = stg.where("position_code IS NOT NULL").select("position_code").distinct()
    return fielded.join(rostered, "position_code", "left_anti")


def position_dimension(stg: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Roster (code, name) pairs plus fielding-only codes; a NULL name falls back to the code."""
    rostered = stg.where("position_code IS NOT NULL").select("position_code", "position_name").distinct()
    extra = fielding_only_positions(stg).selectExpr("position_code", "CAST(NULL AS STRING) AS position_name")
    return rostered.unionByName(extra).selectExpr(
        "position_code",
        "coalesce(position_name, position_code) AS position_name",
        f"{position_group('position_code')} AS position_group",
        f"{position_sort_order('position_code')} AS position_sort_order",
        *audit_columns(cfg))
