"""The model graph: every model as a lazily built DataFrame over one raw table.

Models are built on first use and shared, so a job that needs several of them
plans them together and Catalyst can reuse common exchanges.  A full build
writes the graph out layer by layer (:mod:`dugout.plans.build`) and re-reads
the written tables, which cuts lineage and gives the planner real sizes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from dugout.config import ModelConfig
from dugout.operators import dimensions as D
from dugout.operators import facts as FT
from dugout.operators import reports as R
from dugout.operators import seasons as S
from dugout.operators import teams as TM
from dugout.operators.staging import stage_rosters

# Build order and layer of the sixteen models.
MODEL_LAYERS: list[tuple[str, str]] = [
    ("stage_rosters", "staging"),
    ("hitting_seasons", "intermediate"),
    ("pitching_seasons", "intermediate"),
    ("fielding_seasons", "intermediate"),
    ("player_dimension", "core"),
    ("team_dimension", "core"),
    ("season_dimension", "core"),
    ("position_dimension", "core"),
    ("hitting_fact", "hitting"),
    ("pitching_fact", "pitching"),
    ("fielding_fact", "fielding"),
    ("team_hitting_summary", "hitting"),
    ("team_pitching_summary", "pitching"),
    ("player_season_report", "reports"),
    ("team_season_report", "reports"),
    ("league_leaders", "reports"),
]
MODEL_NAMES = [m for m, _ in MODEL_LAYERS]


class ModelGraph:
    """All models derived from one raw roster DataFrame under one configuration.

    ``overrides`` replaces any model by a given DataFrame (for example one read
    back from its written table); dependants then build on the replacement.
    """

    def __init__(self, raw: DataFrame, cfg: ModelConfig | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.cfg = (cfg or ModelConfig()).resolved()
        self._over = dict(overrides or {})

    def _get(self, name: str, build):
        return self._over[name] if name in self._over else build()

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_overrides(self, **models: DataFrame) -> "ModelGraph":
        return ModelGraph(self.raw, self.cfg, {**self._over, **models})

    @cached_property
    def stage_rosters(self) -> DataFrame:
        return self._get("stage_rosters", lambda: stage_rosters(self.raw))

    @cached_property
    def hitting_seasons(self) -> DataFrame:
        return self._get("hitting_seasons", lambda: S.hitting_seasons(self.stage_rosters, self.cfg))

    @cached_property
    def pitching_seasons(self) -> DataFrame:
        return self._get("pitching_seasons", lambda: S.pitching_seasons(self.stage_rosters, self.cfg))

    @cached_property
    def fielding_seasons(self) -> DataFrame:
        return self._get("fielding_seasons", lambda: S.fielding_seasons(self.stage_rosters, self.cfg))

    @cached_property
    def player_dimension(self) -> DataFrame:
        return self._get("player_dimension", lambda: D.player_dimension(self.stage_rosters, self.cfg))

    @cached_property
    def team_dimension(self) -> DataFrame:
        return self._get("team_dimension", lambda: D.team_dimension(self.stage_rosters, self.cfg))

    @cached_property
    def season_dimension(self) -> DataFrame:
        return self._get("season_dimension", lambda: D.season_dimension(self.stage_rosters, self.cfg))

    @cached_property
    def position_dimension(self) -> DataFrame:
        return self._get("position_dimension", lambda: D.position_dimension(self.stage_rosters, self.cfg))

    @cached_property
    def hitting_fact(self) -> DataFrame:
        return self._get("hitting_fact", lambda: FT.hitting_fact(
            self.hitting_seasons, self.player_dimension, self.team_dimension, self.season_dimension, self.cfg))

    @cached_property
    def pitching_fact(self) -> DataFrame:
        return self._get("pitching_fact", lambda: FT.pitching_fact(
            self.pitching_seasons, self.player_dimension, self.team_dimension, self.season_dimension, self.cfg))

    @cached_property
    def fielding_fact(self) -> DataFrame:
        return self._get("fielding_fact", lambda: FT.fielding_fact(
            self.fielding_seasons, self.player_dimension, self.team_dimension, self.season_dimension,
            self.position_dimension, self.cfg))

    @cached_property
    def team_hitting_summary(self) -> DataFrame:
        return self._get("team_hitting_summary", lambda: TM.team_hitting_summary(self.hitting_fact, self.cfg))

    @cached_property
    def team_pitching_summary(self) -> DataFrame:
        return self._get("team_pitching_summary", lambda: TM.team_pitching_summary(self.pitching_fact, self.cfg))

    @cached_property
    def player_season_report(self) -> DataFrame:
        return self._get("player_season_report", lambda: R.player_season_report(
            self.hitting_fact, self.pitching_fact, self.cfg))

    @cached_property
    def team_season_report(self) -> DataFrame:
        return self._get("team_season_report", lambda: TM.team_season_report(
            self.team_dimension, self.team_hitting_summary, self.team_pitching_summary, self.cfg))

    @cached_property
    def league_leaders(self) -> DataFrame:
        return self._get("league_leaders", lambda: R.league_leaders(self.hitting_fact, self.pitching_fact, self.cfg))
