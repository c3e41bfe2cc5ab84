"""Sabermetric formulas as SQL expressions over stat columns.

Every ratio uses :func:`div`, so a zero or NULL denominator gives NULL and
NULL inputs propagate.  The written order of arithmetic is kept because it
decides the last bits of a DOUBLE.  Player AVG/OBP/SLG/OPS, ERA, WHIP, K/9 and
fielding percentage come from the feed and are not recomputed here.
"""

from __future__ import annotations

from decimal import Decimal

from dugout.functions.casts import div

# Linear weights of the simplified wOBA: walk, hit by pitch, single, double,
# triple, home run.  Decimal literals keep the weighted sum exact.
WOBA_WEIGHTS = (Decimal("0.72"), Decimal("0.75"), Decimal("0.90"), Decimal("1.25"), Decimal("1.60"), Decimal("2.05"))

FIP_CONSTANT = Decimal("3.10")


def iso(slg: str, avg: str) -> str:
    """Isolated power: SLG - AVG."""
    return f"(({slg}) - ({avg}))"


def babip(h: str, hr: str, ab: str, so: str) -> str:
    """(H - HR) / (AB - SO - HR); NULL when the denominator is <= 0."""
    den = f"(({ab}) - ({so}) - ({hr}))"
    return f"CASE WHEN {den} > 0 THEN CAST((({h}) - ({hr})) AS DOUBLE) / CAST({den} AS DOUBLE) END"


def bb_k_ratio(bb: str, so: str) -> str:
    return div(bb, so)


def contact_rate(ab: str, so: str) -> str:
    return div(f"({ab}) - ({so})", ab)


def power_speed_number(hr: str, sb: str) -> str:
    return div(f"2 * ({hr}) * ({sb})", f"({hr}) + ({sb})")


def sb_success_rate(sb: str, cs: str) -> str:
    return div(sb, f"({sb}) + ({cs})")


def woba(bb: str, hbp: str, singles: str, doubles: str, triples: str, hr: str, pa: str) -> str:
    """Weighted on-base average with fixed weights and no sacrifices."""
    w = [f"{v}BD" for v in WOBA_WEIGHTS]
    terms = [f"{w[0]} * ({bb})", f"{w[1]} * ({hbp})", f"{w[2]} * ({singles})", f"{w[3]} * ({doubles})",
             f"{w[4]} * ({triples})", f"{w[5]} * ({hr})"]
    return div(" + ".join(terms), pa)


def ops_plus(ops: str, league_ops: str) -> str:
    """OPS relative to the league mean, times 100 (no park factor)."""
    return f"({div(ops, league_ops)} * 100)"


def xbh_percentage(doubles: str, triples: str, hr: str, h: str) -> str:
    return div(f"({doubles}) + ({triples}) + ({hr})", h)


def fip(hr: str, bb: str, so: str, ip: str, constant: Decimal = FIP_CONSTANT) -> str:
    """Fielding-independent pitching without an HBP term; may be negative."""
    return f"({div(f'13 * ({hr}) + 3 * ({bb}) - 2 * ({so})', ip)} + {float(constant)!r}D)"


def k_bb_ratio(so: str, bb: str) -> str:
    return div(so, bb)


def rate_per_9(stat: str, ip: str) -> str:
    """stat / IP * 9 (divide first)."""
    return f"({div(stat, ip)} * 9)"


def relative_plus(league: str, value: str) -> str:
    """league / value * 100, NULL when either side is 0 (ERA+, WHIP+)."""
    return f"CASE WHEN ({league}) != 0 THEN {div(league, value)} * 100 END"


def win_pct(w: str, losses: str) -> str:
    return div(w, f"({w}) + ({losses})")


def babip_against(h: str, hr: str, so: str) -> str:
    """x = H - HR; NULL when x <= 0, else x / greatest(1, x + SO)."""
    x = f"(({h}) - ({hr}))"
    return f"CASE WHEN {x} > 0 THEN CAST({x} AS DOUBLE) / CAST(greatest(1, {x} + ({so})) AS DOUBLE) END"


def range_factor_per_game(po: str, a: str, g: str) -> str:
    return div(f"({po}) + ({a})", g)


def range_factor_per_9(po: str, a: str, innings: str) -> str:
    return f"({div(f'({po}) + ({a})', innings)} * 9)"


def zone_rating(po: str, a: str, chances: str) -> str:
    return div(f"({po}) + ({a})", chances)


def computed_fielding_pct(po: str, a: str, e: str) -> str:
    return div(f"({po}) + ({a})", f"({po}) + ({a}) + ({e})")


def run_differential(rs: str, ra: str) -> str:
    return f"CAST(({rs}) - ({ra}) AS BIGINT)"


def _squares(rs: str, ra: str) -> tuple[str, str]:
    rs2 = f"power(CAST(({rs}) AS DOUBLE), 2)"
    return rs2, f"({rs2} + power(CAST(({ra}) AS DOUBLE), 2))"


def pythagorean_win_pct(rs: str, ra: str) -> str:
    rs2, d = _squares(rs, ra)
    return div(rs2, d)


def expected_wins(rs: str, ra: str, games: int = 162) -> str:
    """Pythagorean wins over a ``games``-game season, rounded half away from zero."""
    rs2, d = _squares(rs, ra)
    return f"round({div(f'{float(games)!r}D * {rs2}', d)}, 0)"


def win_luck(w: str, rs: str, ra: str, games: int = 162) -> str:
    return f"(({w}) - {expected_wins(rs, ra, games)})"
