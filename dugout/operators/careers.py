"""Career views for comparing players across seasons.

The feed reports one season line per player, and a traded player carries that
same line on each roster, so per-season lines are first reduced to one per
(player, season): the most recently loaded line.  That reduction is a grouped
``max(struct(...))`` (map-side, skew-safe); the per-player steps then work
on at most one row per season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.casts import div

_LINE = ["hitting_games", "hitting_ab", "hitting_runs", "hitting_hits", "hitting_doubles", "hitting_triples",
         "hitting_hr", "hitting_rbi", "hitting_bb", "hitting_so", "hitting_sb", "hitting_cs", "hitting_hbp",
         "hitting_ops"]

_PA = "(hitting_ab + coalesce(hitting_bb, 0) + coalesce(hitting_hbp, 0))"
_TB = "(hitting_hits + hitting_doubles + 2 * hitting_triples + 3 * hitting_hr)"


def season_hitting_lines(stg: DataFrame) -> DataFrame:
    """One hitting line per (player, season): the latest loaded line with at-bats or games."""
    rows = stg.where("player_id IS NOT NULL AND season IS NOT NULL "
                     "AND (hitting_ab > 0 OR hitting_games > 0) AND hitting_ab IS NOT NULL")
    agg = rows.groupBy("player_id", "season").agg(
        F.expr(f"max(struct(loaded_timestamp, team_id, {', '.join(_LINE)})) AS r"))
    return agg.selectExpr("player_id", "season", *[f"r.{c} AS {c}" for c in _LINE])


def player_career_hitting(stg: DataFrame, players: DataFrame) -> DataFrame:
    """Career hitting totals and rates per player, each season counted once.

    A missing walk or hit-by-pitch count reads as none.  A season without a hit
    count (or one of the extra-base counts) enters neither side of the rates
    that need it.
    """
    lines = season_hitting_lines(stg)
    totals = lines.groupBy("player_id").agg(*[F.expr(e) for e in [
        "min(season) AS first_season", "max(season) AS last_season", "count(1) AS seasons",
        "sum(hitting_games) AS games", "sum(hitting_ab) AS at_bats",
        f"sum({_PA}) AS plate_appearances",
        "sum(hitting_hits) AS hits", "sum(hitting_doubles) AS doubles", "sum(hitting_triples) AS triples",
        "sum(hitting_hr) AS home_runs", "sum(hitting_rbi) AS rbis", "sum(hitting_bb) AS walks",
        "sum(hitting_hbp) AS hit_by_pitch", "sum(hitting_so) AS strikeouts", "sum(hitting_sb) AS stolen_bases",
        f"sum({_TB}) AS total_bases",
        f"sum({_PA} - hitting_ab + hitting_hits) AS on_base", f"sum(CASE WHEN hitting_hits IS NOT NULL THEN {_PA} END) AS on_base_pa",
        "sum(CASE WHEN hitting_hits IS NOT NULL THEN hitting_ab END) AS hits_ab",
        f"sum(CASE WHEN {_TB} IS NOT NULL THEN hitting_ab END) AS bases_ab"]])
    names = players.selectExpr("player_id", "full_name AS player_name")
    obp = div("on_base", "on_base_pa")
    slg = div("total_bases", "bases_ab")
    return totals.join(names, "player_id", "left").selectExpr(
        "player_id", "player_name", "first_season", "last_season", "seasons", "games", "at_bats",
        "plate_appearances", "hits", "doubles", "triples", "home_runs", "rbis", "walks", "hit_by_pitch",
        "strikeouts", "stolen_bases", "total_bases",
        f"{div('hits', 'hits_ab')} AS career_avg", f"{obp} AS career_obp", f"{slg} AS career_slg",
        f"({obp} + {slg}) AS career_ops")


def player_ops_trend(stg: DataFrame) -> DataFrame:
    """Each player's OPS by season with the change from the player's previous season with a line.

    The window runs over the reduced lines, at most one row per season of a player.
    """
    lines = season_hitting_lines(stg).select("player_id", "season", "hitting_ops", "hitting_ab")
    w = Window.partitionBy("player_id").orderBy("season")
    prev_season = F.lag("season").over(w)
    prev_ops = F.lag("hitting_ops").over(w)
    return lines.select(
        "player_id", "season", "hitting_ab", F.col("hitting_ops").alias("ops"),
        prev_season.alias("previous_season"), prev_ops.alias("previous_ops"),
        (F.col("hitting_ops") - prev_ops).alias("ops_change"))


_PITCH_LINE = ["pitching_games", "pitching_gs", "pitching_wins", "pitching_losses", "pitching_sv", "pitching_ip",
               "pitching_hits", "pitching_runs", "pitching_er", "pitching_hr", "pitching_bb", "pitching_so"]

# Innings in baseball notation (180.1 = 180 and one third) as outs recorded.
OUTS = "CAST(floor(pitching_ip) * 3 + round((pitching_ip - floor(pitching_ip)) * 10) AS BIGINT)"


def season_pitching_lines(stg: DataFrame) -> DataFrame:
    """One pitching line per (player, season): the latest loaded line with innings or games."""
    rows = stg.where("player_id IS NOT NULL AND season IS NOT NULL "
                     "AND (pitching_ip > 0 OR pitching_games > 0) AND pitching_ip IS NOT NULL")
    agg = rows.groupBy("player_id", "season").agg(
        F.expr(f"max(struct(loaded_timestamp, team_id, {', '.join(_PITCH_LINE)})) AS r"))
    return agg.selectExpr("player_id", "season", *[f"r.{c} AS {c}" for c in _PITCH_LINE])


def player_career_pitching(stg: DataFrame, players: DataFrame) -> DataFrame:
    """Career pitching totals and rates per player, each season counted once.

    Innings are summed as outs (so 0.1 + 0.2 innings make 1.0, not 0.3) and
    rates are taken per out: ERA = ER * 27 / outs, and so on.
    """
    lines = season_pitching_lines(stg)
    totals = lines.groupBy("player_id").agg(*[F.expr(e) for e in [
        "min(season) AS first_season", "max(season) AS last_season", "count(1) AS seasons",
        "sum(pitching_games) AS games", "sum(pitching_gs) AS games_started", "sum(pitching_wins) AS wins",
        "sum(pitching_losses) AS losses", "sum(pitching_sv) AS saves", f"sum({OUTS}) AS outs",
        "sum(pitching_hits) AS hits_allowed", "sum(pitching_er) AS earned_runs", "sum(pitching_hr) AS home_runs_allowed",
        "sum(pitching_bb) AS walks", "sum(pitching_so) AS strikeouts"]])
    names = players.selectExpr("player_id", "full_name AS player_name")
    return totals.join(names, "player_id", "left").selectExpr(
        "player_id", "player_name", "first_season", "last_season", "seasons", "games", "games_started", "wins",
        "losses", "saves", "outs", "CAST(outs AS DOUBLE) / 3 AS innings_pitched", "hits_allowed", "earned_runs",
        "home_runs_allowed", "walks", "strikeouts",
        f"{div('earned_runs * 27', 'outs')} AS career_era",
        f"{div('(hits_allowed + walks) * 3', 'outs')} AS career_whip",
        f"{div('strikeouts * 27', 'outs')} AS career_k_per_9",
        f"({div('(13 * home_runs_allowed + 3 * walks - 2 * strikeouts) * 3', 'outs')} + 3.1D) AS career_fip")


def team_roster_turnover(stg: DataFrame) -> DataFrame:
    """Per team and season: roster size, and players added, lost and kept against the previous season.

    Rosters are distinct (team, season, player) keys; the previous season's
    roster is the same set shifted one season on, and one full outer join on
    (team, season, player) classifies every player.  The join key includes
    the player, so a team holding a large share of the rows is spread over
    many tasks; the final counts are partial aggregates.  Without a roster of
    the season before there is nothing to compare with: added, lost and kept
    are NULL.
    """
    keys = ["team_id", "season", "player_id"]
    roster = (stg.where("team_id IS NOT NULL AND season IS NOT NULL AND player_id IS NOT NULL")
              .select(*keys).distinct())
    now = roster.selectExpr(*keys, "true AS cur")
    before = roster.selectExpr("team_id", "season + 1 AS season", "player_id", "true AS prev")
    j = now.join(before, keys, "full_outer")
    counts = j.groupBy("team_id", "season").agg(*[F.expr(e) for e in [
        "count_if(cur) AS roster_size", "count_if(prev) AS previous_roster_size",
        *[f"CASE WHEN count_if(prev) > 0 THEN count_if({how}) END AS players_{name}" for name, how in
          (("added", "cur AND prev IS NULL"), ("lost", "prev AND cur IS NULL"), ("kept", "cur AND prev"))]]])
    return counts.where("roster_size > 0")


_FIELD_LINE = ["fielding_games", "fielding_gs", "fielding_innings", "fielding_putouts", "fielding_assists",
               "fielding_errors", "fielding_doubleplays"]

FIELDING_OUTS = ("CAST(floor(fielding_innings) * 3 + round((fielding_innings - floor(fielding_innings)) * 10) "
                 "AS BIGINT)")


def player_career_fielding(stg: DataFrame, players: DataFrame) -> DataFrame:
    """Career fielding per player and main position, each season line counted once.

    A season's line is the latest loaded line of the player at that position;
    innings are summed as outs, and rates come from the career totals.
    """
    rows = stg.where("player_id IS NOT NULL AND season IS NOT NULL AND fielding_position IS NOT NULL "
                     "AND fielding_games > 0")
    lines = (rows.groupBy("player_id", "season", "fielding_position")
             .agg(F.expr(f"max(struct(loaded_timestamp, team_id, {', '.join(_FIELD_LINE)})) AS r"))
             .selectExpr("player_id", "season", "fielding_position AS position_code",
                         *[f"r.{c} AS {c}" for c in _FIELD_LINE]))
    totals = lines.groupBy("player_id", "position_code").agg(*[F.expr(e) for e in [
        "min(season) AS first_season", "max(season) AS last_season", "count(1) AS seasons",
        "sum(fielding_games) AS games", "sum(fielding_gs) AS games_started",
        f"sum({FIELDING_OUTS}) AS outs",
        "sum(fielding_putouts) AS putouts", "sum(fielding_assists) AS assists", "sum(fielding_errors) AS errors",
        "sum(fielding_doubleplays) AS double_plays"]])
    names = players.selectExpr("player_id", "full_name AS player_name")
    return totals.join(names, "player_id", "left").selectExpr(
        "player_id", "player_name", "position_code", "first_season", "last_season", "seasons", "games",
        "games_started", "outs", "CAST(outs AS DOUBLE) / 3 AS innings", "putouts", "assists", "errors",
        "double_plays",
        f"{div('putouts + assists', 'putouts + assists + errors')} AS career_fielding_pct",
        f"{div('putouts + assists', 'games')} AS career_range_factor_per_game",
        f"{div('(putouts + assists) * 27', 'outs')} AS career_range_factor_per_9")
