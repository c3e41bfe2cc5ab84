import hashlib
import random
import re
from collections import defaultdict

from dugout.llm import decontamination as dc


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    owners = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            owners[tuple(w[i:i + min(10, len(w))])].add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, ids in owners.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids - {None}
        ids = ",".join(sorted(map(str, found)))
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_matches_brute_force(frame):
    random.seed(5)
    draw = lambda n: [random.choice("ab") + random.choice("xyz") for _ in range(n)]
    long = [draw(random.randint(10, 30)) for _ in range(8)]
    items = [(i, " ".join(w)) for i, w in enumerate(long)]
    items += [(90, "aX, by!"), (91, "az"), (92, None), (93, ""), (None, "q r s"), (90, "ax by ax"), (94, items[0][1])]
    docs = [(100 + i, " ".join(draw(5) + w[random.randint(0, 4):] + draw(9))) for i, w in enumerate(long)]
    docs += [(1, None), (2, ""), (3, "p q r s"), (4, "ax by"), (4, "ax by"), (None, items[1][1]), (5, "ay " * 3000)]
    got = dc.find_contamination(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == brute(docs, items)


def test_empty_tables(frame):
    docs, items = frame([(1, "a b")], "doc_id long, text string"), frame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in dc.find_contamination(docs, items).collect()] == [(1, 2, 0, 0)]
    assert dc.find_contamination(frame([], "doc_id long, text string"), items).count() == 0
