"""Position code classifications.  Codes compare exactly (case-sensitive)."""

from __future__ import annotations

INFIELD = ("1B", "2B", "3B", "SS")
OUTFIELD = ("LF", "CF", "RF")

# Display order of positions on a scorecard; any other code sorts last (99).
SORT_ORDER = {"C": 1, "1B": 2, "2B": 3, "3B": 4, "SS": 5, "LF": 6, "CF": 7, "RF": 8, "DH": 9, "P": 10}


def _in(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _classify(code: str, fallback: str) -> str:
    return (f"CASE WHEN {code} = 'P' THEN 'Pitcher' WHEN {code} = 'C' THEN 'Catcher' "
            f"WHEN {code} IN ({_in(INFIELD)}) THEN 'Infield' WHEN {code} IN ({_in(OUTFIELD)}) THEN 'Outfield' "
            f"WHEN {code} = 'DH' THEN 'Designated Hitter' ELSE '{fallback}' END")


def position_type(code: str) -> str:
    """Fielding-season classification; unknown codes (digits too) are ``Unknown``."""
    return _classify(code, "Unknown")


def position_group(code: str) -> str:
    """Position-dimension classification; unknown codes are ``Other``."""
    return _classify(code, "Other")


def position_sort_order(code: str) -> str:
    whens = " ".join(f"WHEN {code} = '{k}' THEN {v}" for k, v in SORT_ORDER.items())
    return f"CAST(CASE {whens} ELSE 99 END AS INT)"
