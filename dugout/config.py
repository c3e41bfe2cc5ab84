"""Model parameters shared by every job."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from decimal import Decimal


@dataclass(frozen=True)
class ModelConfig:
    """Thresholds, constants and clocks of the model graph.

    ``as_of`` is the date that season and player statuses are judged against
    (default: today).  ``built_at`` is the timestamp stamped into the
    ``dbt_created_at`` / ``dbt_updated_at`` audit columns; one value is used
    for a whole build so that all models of a build agree.
    """

    min_hitting_pa: int = 502
    min_pitching_ip: float = 162.0
    min_fielding_games: int = 81
    fip_constant: Decimal = Decimal("3.10")
    season_games: int = 162
    as_of: _dt.date | None = None
    built_at: _dt.datetime | None = field(default=None)

    def resolved(self) -> "ModelConfig":
        """Return a copy whose clocks are fixed, so repeated use agrees."""
        now = _dt.datetime.now().replace(microsecond=0)
        return replace(
            self,
            as_of=self.as_of or now.date(),
            built_at=self.built_at or now,
        )

    @property
    def as_of_year(self) -> int:
        return (self.as_of or _dt.date.today()).year
