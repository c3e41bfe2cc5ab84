"""Audit columns stamped on marts and reports."""

from __future__ import annotations

from dugout.config import ModelConfig


def build_time(cfg: ModelConfig) -> str:
    """The build timestamp of ``cfg`` as TIMESTAMP_NTZ (the current time when unset)."""
    if cfg.built_at is None:
        return "localtimestamp()"
    return f"CAST('{cfg.built_at.isoformat(sep=' ')}' AS TIMESTAMP_NTZ)"


def audit_columns(cfg: ModelConfig, updated: bool = True) -> list[str]:
    """``dbt_created_at`` and, unless ``updated`` is False, ``dbt_updated_at``."""
    cols = [f"{build_time(cfg)} AS dbt_created_at"]
    if updated:
        cols.append(f"{build_time(cfg)} AS dbt_updated_at")
    return cols
