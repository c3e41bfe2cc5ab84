"""Player-season models for hitting, pitching and fielding lines.

Each keeps the staged rows that carry a line of its kind (repeats stay),
adds counting totals and a qualification flag against a threshold that
ignores season length.  All are narrow: a filter and one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dugout.config import ModelConfig
from dugout.functions.metrics import computed_fielding_pct as _cfp
from dugout.functions.positions import position_type

_H = ["games", "ab", "runs", "hits", "doubles", "triples", "hr", "rbi", "bb", "so", "sb", "cs", "hbp", "ibb"]
_P = ["games", "gs", "wins", "losses", "sv", "holds", "ip", "hits", "runs", "er", "hr", "bb", "so",
      "era", "whip", "avg", "k9"]


def hitting_seasons(stg: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Rows with a hitting line; adds singles, PA (no sacrifices), total bases and qualification."""
    singles = "hitting_hits - hitting_doubles - hitting_triples - hitting_hr"
    pa = "hitting_ab + hitting_bb + hitting_hbp"
    tb = f"({singles}) + 2 * hitting_doubles + 3 * hitting_triples + 4 * hitting_hr"
    return (stg.where("(hitting_ab > 0 OR hitting_games > 0) AND hitting_ab IS NOT NULL")
            .selectExpr(
                "player_id", "team_id", "season", "player_team_season_key",
                *[f"hitting_{n}" for n in _H],
                f"{singles} AS hitting_singles", f"{pa} AS hitting_pa", f"{tb} AS hitting_tb",
                "hitting_avg", "hitting_obp", "hitting_slg", "hitting_ops",
                f"coalesce(({pa}) >= {cfg.min_hitting_pa}, false) AS is_qualified_hitter"))


PITCHER_ROLE = ("CASE WHEN pitching_games > 0 AND try_divide(CAST(pitching_gs AS DOUBLE), "
                "CAST(pitching_games AS DOUBLE)) >= 0.5 THEN 'Starter' "
                "WHEN pitching_sv >= 3 THEN 'Closer' ELSE 'Reliever' END")


def pitching_seasons(stg: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Rows with a pitching line; innings stay the decimal read (161.2 < 162).

    Role, first match: Starter if GS/G >= 0.5 (G > 0), Closer if SV >= 3, else Reliever.
    """
    return (stg.where("(pitching_ip > 0 OR pitching_games > 0) AND pitching_ip IS NOT NULL")
            .selectExpr(
                "player_id", "team_id", "season", "player_team_season_key",
                *[f"pitching_{n}" for n in _P],
                f"coalesce(pitching_ip >= {float(cfg.min_pitching_ip)!r}D, false) AS is_qualified_pitcher",
                f"{PITCHER_ROLE} AS pitcher_role"))


def fielding_seasons(stg: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Rows with a fielding position and games; chances recomputed as PO + A + E."""
    f = ["games", "gs", "innings", "putouts", "assists", "errors", "doubleplays", "percentage"]
    return (stg.where("fielding_games > 0 AND fielding_position IS NOT NULL")
            .selectExpr(
                "player_id", "team_id", "season", "fielding_position AS position_code",
                "player_team_season_position_key",
                *[f"fielding_{n}" for n in f],
                "fielding_putouts + fielding_assists + fielding_errors AS fielding_chances",
                f"coalesce(fielding_games >= {cfg.min_fielding_games}, false) AS is_qualified_fielder",
                f"{position_type('fielding_position')} AS position_type"))


def computed_fielding_pct(fielding: DataFrame) -> DataFrame:
    """Fielding percentage recomputed from PO, A and E for every fielding row."""
    return fielding.selectExpr(
        "player_team_season_position_key", "player_id", "team_id", "season", "position_code",
        f"{_cfp('fielding_putouts', 'fielding_assists', 'fielding_errors')} AS computed_fielding_pct")
