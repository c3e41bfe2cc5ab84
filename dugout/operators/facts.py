"""League baselines and the player-season facts.

Facts are star joins: the season rows join the player, team and season
dimensions (inner; a team id with several names fans out, one row per name)
and left-join a per-season league baseline, so a season without qualifiers
keeps its rows with NULL relative metrics.

Dimension sides other than players, and the baselines, have few rows however
many players there are, so they are broadcast.  Dealing out the player rows by
season or team instead would leave each season, or a large team, to one task.
The player side joins on player_id, a key without heavy repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.config import ModelConfig
from dugout.functions import metrics as M
from dugout.functions.audit import audit_columns
from dugout.functions.casts import div


def _agg(df: DataFrame, keys: list[str], exprs: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(e) for e in exprs])


def league_hitting_baselines(hitting: DataFrame) -> DataFrame:
    """Per season, plain means of OPS, AVG, OBP and SLG over qualified hitter rows."""
    return _agg(hitting.where("is_qualified_hitter"), ["season"],
                ["avg(hitting_ops) AS league_avg_ops", "avg(hitting_avg) AS league_avg_avg",
                 "avg(hitting_obp) AS league_avg_obp", "avg(hitting_slg) AS league_avg_slg"])


def league_pitching_baselines(pitching: DataFrame) -> DataFrame:
    """Per season, plain means of ERA and WHIP over qualified pitcher rows."""
    return _agg(pitching.where("is_qualified_pitcher"), ["season"],
                ["avg(pitching_era) AS league_avg_era", "avg(pitching_whip) AS league_avg_whip"])


def position_fielding_baselines(fielding: DataFrame) -> DataFrame:
    """Per season and position, mean fielding percentage and mean (PO + A) / G of qualified rows."""
    rf = M.range_factor_per_game("fielding_putouts", "fielding_assists", "fielding_games")
    return _agg(fielding.where("is_qualified_fielder"), ["season", "position_code"],
                ["avg(fielding_percentage) AS avg_fielding_pct", f"avg({rf}) AS avg_range_factor"])


def _star(rows: DataFrame, players: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    p = players.selectExpr("player_id", "full_name AS player_name", "primary_position_code",
                           "primary_position_name")
    t = teams.select("team_id", "team_name")
    s = seasons.select("season", "season_status")
    return rows.join(p, "player_id").join(F.broadcast(t), "team_id").join(F.broadcast(s), "season")


_IDENTITY = ["player_id", "team_id", "season", "player_name", "primary_position_code", "primary_position_name",
             "team_name", "season_status"]


def hitting_fact(hitting: DataFrame, players: DataFrame, teams: DataFrame, seasons: DataFrame,
                 cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Player-season hitting with ISO, BABIP, BB/K, contact, power-speed, SB%, wOBA, OPS+ and XBH%."""
    base = league_hitting_baselines(hitting).select("season", "league_avg_ops")
    j = _star(hitting, players, teams, seasons).join(F.broadcast(base), "season", "left")
    stats = ["games", "ab", "pa", "runs", "hits", "singles", "doubles", "triples", "hr", "rbi", "bb", "ibb", "so",
             "sb", "cs", "hbp", "tb", "avg", "obp", "slg", "ops"]
    return j.selectExpr(
        "player_team_season_key", *_IDENTITY, *[f"hitting_{n}" for n in stats],
        f"{M.iso('hitting_slg', 'hitting_avg')} AS iso",
        f"{M.babip('hitting_hits', 'hitting_hr', 'hitting_ab', 'hitting_so')} AS babip",
        f"{M.bb_k_ratio('hitting_bb', 'hitting_so')} AS bb_k_ratio",
        f"{M.contact_rate('hitting_ab', 'hitting_so')} AS contact_rate",
        f"{M.power_speed_number('hitting_hr', 'hitting_sb')} AS power_speed_number",
        f"{M.sb_success_rate('hitting_sb', 'hitting_cs')} AS sb_success_rate",
        f"{M.woba('hitting_bb', 'hitting_hbp', 'hitting_singles', 'hitting_doubles', 'hitting_triples', 'hitting_hr', 'hitting_pa')} AS woba",
        f"{M.ops_plus('hitting_ops', 'league_avg_ops')} AS ops_plus",
        f"{M.xbh_percentage('hitting_doubles', 'hitting_triples', 'hitting_hr', 'hitting_hits')} AS xbh_percentage",
        "is_qualified_hitter",
        *audit_columns(cfg))


def pitching_fact(pitching: DataFrame, players: DataFrame, teams: DataFrame, seasons: DataFrame,
                  cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Player-season pitching with FIP, K/BB, per-nine rates, ERA+, WHIP+, win%, BABIP against and workload."""
    base = league_pitching_baselines(pitching)
    j = _star(pitching, players, teams, seasons).join(F.broadcast(base), "season", "left")
    stats = ["games", "gs", "ip", "wins", "losses", "sv", "holds", "hits", "runs", "er", "hr", "bb", "so", "era",
             "whip", "avg", "k9"]
    return j.selectExpr(
        "player_team_season_key", *_IDENTITY, *[f"pitching_{n}" for n in stats],
        f"{M.fip('pitching_hr', 'pitching_bb', 'pitching_so', 'pitching_ip', cfg.fip_constant)} AS fip",
        f"{M.k_bb_ratio('pitching_so', 'pitching_bb')} AS k_bb_ratio",
        f"{M.rate_per_9('pitching_bb', 'pitching_ip')} AS bb_per_9",
        f"{M.rate_per_9('pitching_hr', 'pitching_ip')} AS hr_per_9",
        f"{M.rate_per_9('pitching_hits', 'pitching_ip')} AS h_per_9",
        f"{M.relative_plus('league_avg_era', 'pitching_era')} AS era_plus",
        f"{M.relative_plus('league_avg_whip', 'pitching_whip')} AS whip_plus",
        f"{M.win_pct('pitching_wins', 'pitching_losses')} AS win_pct",
        f"{M.babip_against('pitching_hits', 'pitching_hr', 'pitching_so')} AS babip_against",
        f"{div('pitching_ip', 'pitching_games')} AS ip_per_game",
        f"{div('pitching_ip', 'pitching_gs')} AS ip_per_start",
        "pitcher_role", "is_qualified_pitcher",
        *audit_columns(cfg))


def fielding_fact(fielding: DataFrame, players: DataFrame, teams: DataFrame, seasons: DataFrame,
                  positions: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Player-season-position fielding with range factors, zone rating and position-relative ratings."""
    base = position_fielding_baselines(fielding)
    pos = positions.select("position_code", "position_name", "position_group")
    j = (_star(fielding, players, teams, seasons)
         .join(F.broadcast(pos), "position_code")
         .join(F.broadcast(base), ["season", "position_code"], "left"))
    stats = ["games", "gs", "innings", "putouts", "assists", "errors", "doubleplays", "percentage", "chances"]
    rf_game = M.range_factor_per_game("fielding_putouts", "fielding_assists", "fielding_games")
    return j.selectExpr(
        "player_team_season_position_key", "player_id", "team_id", "season", "position_code",
        "player_name", "team_name", "season_status", "position_name", "position_group",
        *[f"fielding_{n}" for n in stats],
        f"{rf_game} AS range_factor_per_game",
        f"{M.range_factor_per_9('fielding_putouts', 'fielding_assists', 'fielding_innings')} AS range_factor_per_9",
        f"{M.zone_rating('fielding_putouts', 'fielding_assists', 'fielding_chances')} AS zone_rating",
        f"({div('fielding_percentage', 'avg_fielding_pct')} * 100) AS normalized_fielding_pct",
        f"({div(rf_game, 'avg_range_factor')} * 100) AS normalized_range_factor",
        f"{div('fielding_errors', 'fielding_games')} AS errors_per_game",
        f"{div('fielding_doubleplays', 'fielding_games')} AS double_plays_per_game",
        f"{div('fielding_assists', 'fielding_chances')} AS assist_rate",
        "position_type", "is_qualified_fielder",
        *audit_columns(cfg))
