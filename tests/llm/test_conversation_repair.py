"""Repairs against a search over all edits; the turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from dugout.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.rstrip(R.WHITE_SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """The first complete reading by (cost, audit) among all edits, as cost, audit and lines."""
    fault, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, lines
        steps = [("I", 2, i, r, "") for r in "ua"]
        if i < len(turns):
            role, text = turns[i][1:]
            extra = fault[i] == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, lines))
            if fault[i] not in ("blank", "duplicate"):
                steps += [("K", extra, i + 1, role[:1], text)] + [("R", 2 + extra, i + 1, r, text) for r in "ua"]
        for edit, price, j, r, text in steps:
            if r and r in FOLLOWS[last]:
                role = turns[i][1] if edit == "K" else {"u": "user", "a": "assistant"}[r]
                heapq.heappush(heap, (cost + price, audit + edit, j, r, (*lines, f"{role}:{text}")))


def made_up(rng, n):
    text = lambda: rng.choice(["Yes.", "No", " ", "", "Fine!", "Why?\n", f"Word {rng.random()}.", f"Cut {rng.random()}"])
    return [(i, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), text()) for i in range(n)]


@pytest.fixture(params=[1, 7])
def parts(request, spark):
    """Conversations in one task, and cut over several."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for key, value in zip(before, (str(request.param), "false"), strict=True):
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_repairs_are_the_cheapest(spark, frame, parts):
    rng = random.Random(3)
    talks = {i: made_up(rng, n) for i, n in enumerate([*range(1, 9), 12, 60, 3, 5, 2, 1])}
    rows = frame([(i, *turn) for i, turns in talks.items() for turn in turns], SCHEMA)
    got = {r.conv_id: r for r in R.summarize_repairs(R.repair_conversations(rows)).collect()}
    assert set(got) == set(talks)
    for i, turns in talks.items():
        cost, audit, lines = cheapest(turns)
        assert (got[i].cost, got[i].audit) == (cost, audit)
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[0] for _, role, _ in turns]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


def test_odd_rows(spark, frame):
    rows = frame([(None, 5, "user", "Hello?"), (None, None, "system", "Be kind."), (None, 9, "assistant", "Hello!"),
                  (1, None, None, None), (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "Ho.")], SCHEMA)
    repair = R.repair_conversations(rows)
    got = {r.conv_id: r for r in repair.report.collect()}
    assert (got[None].audit, got[None].gaps, got[None].cost) == ("KKK", 3, 0)
    assert (got[1].audit, got[1].blank, got[1].gaps) == ("D", 1, 0)
    assert (got[2].audit, got[2].duplicate, got[2].gaps, got[2].illegal) == ("KDK", 1, 2, 1)
    turns = sorted((r.conv_id or 0, r.position, r.role, r.text) for r in repair.turns.collect())
    assert turns == [(0, 0, "system", "Be kind."), (0, 1, "user", "Hello?"), (0, 2, "assistant", "Hello!"), (2, 0, "user", "Hi."), (2, 1, "assistant", "Ho.")]
    assert R.summarize_repairs(R.repair_conversations(rows.where("false"))).count() == 0
