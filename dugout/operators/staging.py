"""Staging: the raw roster table with names in lower case and stats typed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dugout.functions.casts import to_double, to_int
from dugout.functions.keys import surrogate_key

# raw column -> staged column, for columns copied as they are
_COPIED = [
    ("PLAYER_ID", "player_id"), ("TEAM_ID", "team_id"), ("SEASON", "season"),
    ("FIRST_NAME", "first_name"), ("LAST_NAME", "last_name"), ("FULL_NAME", "full_name"),
    ("BIRTH_DATE", "birth_date"), ("BIRTH_CITY", "birth_city"), ("BIRTH_STATE_PROVINCE", "birth_state"),
    ("BIRTH_COUNTRY", "birth_country"), ("HEIGHT", "height"), ("WEIGHT", "weight"), ("BATS", "bats"),
    ("THROWS", "throws"), ("DEBUT_DATE", "debut_date"), ("POSITION_CODE", "position_code"),
    ("POSITION_NAME", "position_name"), ("PRIMARY_POSITION_CODE", "primary_position_code"),
    ("PRIMARY_POSITION_NAME", "primary_position_name"), ("TEAM_NAME", "team_name"),
    ("JERSEY_NUMBER", "jersey_number"), ("STATUS", "player_status"),
]

# staged stat columns in order, with how each is read from its raw text column
_INT, _DOUBLE = "int", "double"
_STATS = (
    [(f"hitting_{c}", _INT) for c in ("games", "ab", "runs", "hits", "doubles", "triples", "hr", "rbi", "bb",
                                       "so", "sb", "cs", "hbp", "ibb")]
    + [(f"hitting_{c}", _DOUBLE) for c in ("avg", "obp", "slg", "ops")]
    + [(f"pitching_{c}", _INT) for c in ("games", "gs", "wins", "losses", "sv", "holds")]
    + [("pitching_ip", _DOUBLE)]
    + [(f"pitching_{c}", _INT) for c in ("hits", "runs", "er", "hr", "bb", "so")]
    + [(f"pitching_{c}", _DOUBLE) for c in ("era", "whip", "avg", "k9")]
    + [("fielding_position", None), ("fielding_games", _INT), ("fielding_gs", _INT),
       ("fielding_innings", _DOUBLE)]
    + [(f"fielding_{c}", _INT) for c in ("putouts", "assists", "errors", "doubleplays")]
    + [("fielding_percentage", _DOUBLE)]
)


def _raw_name(staged: str) -> str:
    return "FIELDING_FIELDINGPERCENTAGE" if staged == "fielding_percentage" else staged.upper()


def staging_expressions() -> list[str]:
    """The 69 staged columns as SQL over the raw columns."""
    exprs = [f"{src} AS {dst}" for src, dst in _COPIED]
    for name, kind in _STATS:
        src = _raw_name(name)
        read = src if kind is None else (to_int(src) if kind == _INT else to_double(src))
        exprs.append(f"{read} AS {name}")
    exprs.append("LOADED_TIMESTAMP AS loaded_timestamp")
    exprs.append(f"{surrogate_key('PLAYER_ID', 'TEAM_ID', 'SEASON')} AS player_team_season_key")
    exprs.append(f"{surrogate_key('PLAYER_ID', 'TEAM_ID', 'SEASON', 'FIELDING_POSITION')} "
                 "AS player_team_season_position_key")
    return exprs


def stage_rosters(raw: DataFrame) -> DataFrame:
    """Project the raw table to the 69 staged columns; drops no rows.

    Integer stats read through a rounded double (``12.0`` -> 12), rates and
    innings as DOUBLE (``180.1`` stays 180.1); unparsable text is NULL.
    Adds MD5 surrogate keys over (player, team, season) and over the same
    plus the fielding position.  One projection, no shuffle.
    """
    return raw.selectExpr(*staging_expressions())
