"""Metric formulas, casts, keys and rounding on worked examples."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.functions import metrics as M
from dugout.functions.casts import div, to_double, to_int
from dugout.functions.keys import surrogate_key
from dugout.functions.positions import position_group, position_sort_order, position_type
from dugout.functions.rounding import round_half_away


def one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{n} {_t(v)}" for n, v in cols.items()))
    return df.selectExpr(f"{expr} AS v").first()["v"]


def _t(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "double"
    return "string"


def test_text_casts(spark):
    df = spark.createDataFrame([(".275",), ("-.--",), (".---",), ("12.0",), ("",), ("12.5",), (None,)], "t string")
    got = df.selectExpr(f"{to_double('t')} AS d", f"{to_int('t')} AS i").collect()
    assert [r.d for r in got] == [0.275, None, None, 12.0, None, 12.5, None]
    assert [r.i for r in got] == [0, None, None, 12, None, 13, None]


def test_div_is_null_on_zero_and_null(spark):
    assert one(spark, div("a", "b"), a=1, b=0) is None
    assert one(spark, div("a", "b"), a=1, b=2) == 0.5


def test_hitter_worked_example(spark):
    h = dict(ab=500, h=150, d2=30, d3=5, hr=25, bb=60, hbp=5, so=100, sb=20, cs=5, avg=0.300, slg=0.530,
             ops=0.911, lg=0.8, singles=90, pa=565)
    assert one(spark, M.iso("slg", "avg"), **h) == pytest.approx(0.23)
    assert one(spark, M.babip("h", "hr", "ab", "so"), **h) == pytest.approx(0.333333, abs=1e-6)
    assert one(spark, M.bb_k_ratio("bb", "so"), **h) == pytest.approx(0.6)
    assert one(spark, M.contact_rate("ab", "so"), **h) == pytest.approx(0.8)
    assert one(spark, M.power_speed_number("hr", "sb"), **h) == pytest.approx(22.222222, abs=1e-6)
    assert one(spark, M.sb_success_rate("sb", "cs"), **h) == pytest.approx(0.8)
    assert one(spark, M.woba("bb", "hbp", "singles", "d2", "d3", "hr", "pa"), **h) == pytest.approx(0.397699, abs=1e-6)
    assert one(spark, M.ops_plus("ops", "lg"), **h) == pytest.approx(113.875)
    assert one(spark, M.xbh_percentage("d2", "d3", "hr", "h"), **h) == pytest.approx(0.4)


def test_woba_weighted_sum_is_exact(spark):
    # 0.72 * 1 + ... summed as decimals, then divided once
    got = one(spark, M.woba("bb", "hbp", "s", "d", "t", "hr", "pa"), bb=1, hbp=1, s=1, d=1, t=1, hr=1, pa=3)
    assert got == float(Decimal("7.27")) / 3


def test_pitcher_worked_example(spark):
    p = dict(g=30, gs=30, ip=180.1, w=15, l=5, h=150, hr=20, bb=50, so=200, era=3.0, whip=1.11, lera=3.6, lwhip=1.2)
    assert one(spark, M.fip("hr", "bb", "so", "ip"), **p) == pytest.approx(3.155525, abs=1e-6)
    assert one(spark, M.k_bb_ratio("so", "bb"), **p) == pytest.approx(4.0)
    assert one(spark, M.rate_per_9("bb", "ip"), **p) == pytest.approx(2.498612, abs=1e-6)
    assert one(spark, M.rate_per_9("hr", "ip"), **p) == pytest.approx(0.999445, abs=1e-6)
    assert one(spark, M.rate_per_9("h", "ip"), **p) == pytest.approx(7.495836, abs=1e-6)
    assert one(spark, M.relative_plus("lera", "era"), **p) == pytest.approx(120.0)
    assert one(spark, M.relative_plus("lwhip", "whip"), **p) == pytest.approx(108.108108, abs=1e-6)
    assert one(spark, M.win_pct("w", "l"), **p) == pytest.approx(0.75)
    assert one(spark, M.babip_against("h", "hr", "so"), **p) == pytest.approx(0.393939, abs=1e-6)
    assert one(spark, div("ip", "g"), **p) == pytest.approx(6.003333, abs=1e-6)


def test_pitcher_edge_cases(spark):
    assert one(spark, M.relative_plus("lg", "era"), lg=3.6, era=0.0) is None
    assert one(spark, M.relative_plus("lg", "era"), lg=0.0, era=3.0) is None
    # a NULL strikeout count leaves greatest(1, NULL) = 1
    got = one(spark, M.babip_against("h", "hr", "so"), h=5, hr=1, so=None)
    assert got == 4.0
    assert one(spark, M.babip("h", "hr", "ab", "so"), h=1, hr=1, ab=1, so=1) is None


def test_fielder_worked_example(spark):
    f = dict(g=150, inn=1300.2, po=250, a=400, e=10, dp=90, ch=660)
    assert one(spark, M.range_factor_per_game("po", "a", "g"), **f) == pytest.approx(4.333333, abs=1e-6)
    assert one(spark, M.range_factor_per_9("po", "a", "inn"), **f) == pytest.approx(4.499308, abs=1e-6)
    assert one(spark, M.zone_rating("po", "a", "ch"), **f) == pytest.approx(0.984848, abs=1e-6)
    assert one(spark, M.computed_fielding_pct("po", "a", "e"), **f) == pytest.approx(0.984848, abs=1e-6)
    assert one(spark, div("e", "g"), **f) == pytest.approx(0.066667, abs=1e-6)
    assert one(spark, div("dp", "g"), **f) == pytest.approx(0.6)
    assert one(spark, div("a", "ch"), **f) == pytest.approx(0.606061, abs=1e-6)


def test_team_worked_example(spark):
    t = dict(rs=800, ra=700, w=95)
    assert one(spark, M.run_differential("rs", "ra"), **t) == 100
    assert one(spark, M.pythagorean_win_pct("rs", "ra"), **t) == pytest.approx(0.566372, abs=1e-6)
    assert one(spark, M.expected_wins("rs", "ra"), **t) == 92
    assert one(spark, M.win_luck("w", "rs", "ra"), **t) == 3
    assert one(spark, M.pythagorean_win_pct("rs", "ra"), rs=0, ra=0) is None


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(1, 10, 2022, None)], "p bigint, t bigint, s int, pos string")
    r = df.selectExpr(f"{surrogate_key('p', 't', 's')} AS k1", f"{surrogate_key('p', 't', 's', 'pos')} AS k2").first()
    assert r.k1 == "e46da62083dacedd0027f1cb09978efc"
    assert r.k2 == "331416c7577c5683f9928cd2d5327ccc"


def test_position_classes(spark):
    codes = ["P", "C", "SS", "CF", "DH", "6", "ss", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = df.selectExpr(f"{position_type('c')} AS t", f"{position_group('c')} AS g",
                        f"{position_sort_order('c')} AS o").collect()
    assert [r.t for r in got] == ["Pitcher", "Catcher", "Infield", "Outfield", "Designated Hitter", "Unknown",
                                  "Unknown", "Unknown"]
    assert [r.g for r in got][5:] == ["Other", "Other", "Other"]
    assert [r.o for r in got] == [10, 1, 5, 7, 9, 99, 99, 99]


def _exact_round(x: float, digits: int) -> float:
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(x).quantize(q, rounding=ROUND_HALF_UP))


def test_round_half_away_uses_exact_binary_value(spark):
    values = [752.05, 752.25, 1.005, 2.675, -2.675, 0.125, 99.95, 15041 / 20, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.v for r in df.selectExpr(f"{round_half_away('x', 1)} AS v").collect()]
    want = [None if v is None else _exact_round(v, 1) for v in values]
    assert got == want
    got2 = [r.v for r in df.selectExpr(f"{round_half_away('x', 2)} AS v").collect()]
    assert got2 == [None if v is None else _exact_round(v, 2) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=60))
def test_round_half_away_matches_decimal_on_means(spark, nums, count):
    mean = sum(nums) / count
    if not math.isfinite(mean):
        return
    df = spark.createDataFrame([(mean,)], "x double")
    got = df.selectExpr(f"{round_half_away('x', 1)} AS a", f"{round_half_away('x', 2)} AS b").first()
    assert got.a == _exact_round(mean, 1)
    assert got.b == _exact_round(mean, 2)
