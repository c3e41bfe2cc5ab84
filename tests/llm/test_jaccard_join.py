import random
import re

import numpy as np

from dugout.llm import jaccard_join as jj
from dugout.llm.components import connected_components


def brute(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))


def near_copies(seed, longest):
    random.seed(seed)
    word = lambda: random.choice("abcdefgh") + random.choice("ijklmno") + random.choice("pqrst")
    rows = []
    for _ in range(6):
        base = [word() for _ in range(random.randint(6, longest))]
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randint(0, 1 + len(base) // 25)):
                copy[random.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_matches_brute_force(frame):
    rows = near_copies(1, 120) + [(900, None), (901, ""), (902, " \n"), (903, "A b"), (904, "a B"), (905, "a b c d"), (906, "z " * 4000)]
    got = jj.near_duplicates(frame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute(rows)


def test_small_sets_meet_on_pairs_of_shingles(frame, monkeypatch):
    rows = near_copies(2, 30)
    monkeypatch.setattr(jj, "cheapest_boundary", lambda sets, scanned: 20)
    got = jj.near_duplicates(frame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute(rows)


def test_boundary_follows_cost():
    sets = np.full(jj.LARGEST_SMALL + 1, 10)
    assert jj.cheapest_boundary(sets, sets) == 0
    assert jj.cheapest_boundary(sets, sets * 10**6) == jj.LARGEST_SMALL


def test_no_rows(frame):
    assert jj.near_duplicates(frame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
