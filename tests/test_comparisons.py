"""Player comparison and roster reconciliation on small made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from dugout.operators import reconcile as RC
from dugout.operators import similarity as SI
from tests.rows import LOAD, hitter, pitcher, raw_df

FACT = "player_id long, season int, is_qualified_hitter boolean, " + ", ".join(f"{m} double" for m in SI.METRICS)


def expected(rows, k):
    """Distances of the k nearest seasons of others, by comparing all with all."""
    values = defaultdict(lambda: defaultdict(set))
    for player, season, qualified, *metrics in rows:
        if qualified:
            for m, v in enumerate(metrics):
                values[player, season][m] |= {v} - {None}
    means = {key: [sum(found[m]) / len(found[m]) for m in range(6)] for key, found in values.items() if all(found[m] for m in range(6))}
    scaled = {}
    for (player, season), point in means.items():
        peers = [p for (_, s), p in means.items() if s == season]
        mean = [sum(p[m] for p in peers) / len(peers) for m in range(6)]
        sd = [math.sqrt(sum((p[m] - mean[m]) ** 2 for p in peers) / len(peers)) for m in range(6)]
        scaled[player, season] = [0 if len({p[m] for p in peers}) == 1 else (point[m] - mean[m]) / sd[m] for m in range(6)]
    return {key: sorted(math.dist(point, other) for (p, _), other in scaled.items() if p != key[0])[:k] for key, point in scaled.items()}


@pytest.mark.parametrize("n, cell", [(250, 16), (3, 512)])
def test_similar_hitters_are_the_nearest(spark, scratch_dir, monkeypatch, n, cell):
    monkeypatch.setattr(SI, "CELL", cell)
    rng = random.Random(4)
    rows = [(rng.randrange(n // 2 + 1), rng.randrange(2020, 2023), rng.random() < 0.9, *[round(rng.gauss(0.3, 0.1), 2) for _ in range(5)],
             None if rng.random() < 0.05 else 0.5) for _ in range(n)]
    rows += rows[:5]
    got = defaultdict(list)
    for r in SI.similar_hitters(spark.createDataFrame(rows, FACT), scratch_dir + "/run", k=4).collect():
        got[r.player_id, r.season].append((r.rank, r.distance))
        assert r.similar_player_id != r.player_id
    want = {key: found for key, found in expected(rows, 4).items() if found}
    assert set(got) == set(want)
    for key, found in got.items():
        assert [rank for rank, _ in sorted(found)] == list(range(1, len(want[key]) + 1))
        assert [d for _, d in sorted(found)] == pytest.approx(want[key])


def test_no_qualified_hitters(spark, scratch_dir):
    assert SI.similar_hitters(spark.createDataFrame([], FACT), scratch_dir + "/run").count() == 0


def test_reconciliation(spark):
    later = dict(LOADED_TIMESTAMP=LOAD + dt.timedelta(days=1))
    landed = [hitter(1), hitter(2, hr="30"), hitter(3, sb=None), hitter(4), hitter(5, hr="40"), pitcher(6, sv=1), hitter(7, team_id=11),
              hitter(9), hitter(9, hr="26")]
    stored = [hitter(1, hr="25.0"), hitter(1), hitter(2), hitter(3, sb="0"), hitter(5), hitter(5, hr="40", **later), pitcher(6), hitter(8),
              hitter(7, team_id=12), hitter(9, hr="26")]
    found = {r.player_id: tuple(r)[3:] for r in RC.reconcile_rosters(raw_df(spark, landed), raw_df(spark, stored)).collect()}
    assert found == {2: ("changed", True, False, False), 3: ("changed", True, False, False), 4: ("missing", None, None, None),
                     6: ("changed", False, True, False), 8: ("extra", None, None, None)}
