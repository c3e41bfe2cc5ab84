"""Toxicity, quality and URL verdicts; texts, labels and addresses are made up for the tests."""

import pickle
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm import gru, quality, toxicity, url_filters
from dugout.llm import words as W

TEXT = "doc_id long, text string"


def sentence(rng, n):
    return " ".join(rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("klmnp") + rng.choice("aeiou") for _ in range(n))


def toxic_rows():
    """Every fourth text holds one of a few invented insults, some with an ending never seen before."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(400):
        words = sentence(rng, rng.randint(5, 120)).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["zworfle", "quixxen" + rng.choice("aeiou") + rng.choice("klm"), "Zworfle"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    return rows, labels


def test_toxicity_on_held_out_rows(frame):
    rows, labels = toxic_rows()
    odd = [(1000, None), (1001, ""), (None, "x"), (0, rows[0][1]), (1002, "word " * 20_000)]
    got = toxicity.score_toxicity(frame(rows + odd, TEXT), frame(labels + [(1001, None)], "doc_id long, toxic int")).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    held = [(r.predicted, int(r.doc_id % 4 == 0)) for r in got if r.held_out and r.doc_id < 1000]
    assert len(held) > 80 and np.mean([a == b for a, b in held]) > 0.95


def test_toxicity_learns_from_long_texts(frame):
    rows, labels = toxic_rows()
    got = toxicity.score_toxicity(frame([(i, text + " word" * 4100) for i, text in rows], TEXT), frame(labels, "doc_id long, toxic int")).collect()
    assert np.mean([r.predicted == int(r.doc_id % 4 == 0) for r in got if r.held_out]) > 0.95


def test_toxicity_without_labels(frame):
    got = toxicity.score_toxicity(frame([(1, "a")], TEXT), frame([], "doc_id long, toxic int")).collect()
    assert [r.score for r in got] == [0.0]


def test_gradients_match_differences():
    r = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in gru.new_weights(2, 3, r).items()}
    x, present, y = r.standard_normal((5, 4, 2)), np.ones((5, 4), bool), np.array([0, 1, 1, 0.0])
    present[3:, 0] = False

    def loss(w):
        p = gru.forward(w, x, present)[0]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).sum()

    score, seen = gru.forward(weights, x, present, keep=True)
    for name, gradient in gru.gradients(weights, score - y, seen).items():
        at = tuple(r.integers(0, n) for n in weights[name].shape)
        moved = [{**weights, name: weights[name].copy()} for _ in range(2)]
        moved[0][name][at] += 1e-4
        moved[1][name][at] -= 1e-4
        assert abs((loss(moved[0]) - loss(moved[1])) / 2e-4 - gradient[at]) < 1e-2


def brute_rules(text):
    text = text or ""
    words, seen, again = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_rule_counts_match_brute_force():
    rng = random.Random(3)
    texts = [None, "", "\n", "a\na", "a\na\n", "x\r\nx\r\n", "é#é\n\n \n"]
    texts += ["".join(rng.choices(["a", "b", " ", "\n", "é", "$", "a b\n"], k=rng.randint(0, 40))) for _ in range(500)]
    counts = quality.rule_statistics(W.text_bytes(pa.array(texts, pa.string())))
    assert list(zip(*[counts[c].tolist() for c in quality.RULES], strict=True)) == [brute_rules(t) for t in texts]


def test_quality_rejects_what_labels_call_bad(frame):
    rng, rows, labels = random.Random(4), [], []
    for i in range(300):
        words = sentence(rng, 80).split()
        rows.append((i, " ".join(w + "$$$" if i % 5 == 0 else w for w in words)))
        if i % 2:
            labels.append((i, int(i % 5 != 0)))
    odd = [(900, None), (901, "short"), (902, "a b c " * 40), (None, sentence(rng, 80))]
    got = quality.judge_quality(frame(rows + odd, TEXT), frame(labels, "doc_id long, quality int")).collect()
    assert len(got) == 304
    unseen = [(r.kept, r.doc_id % 5 != 0) for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 2 == 0]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert {r.doc_id for r in got if r.base_failed} == {900, 901, 902}
    alone = quality.judge_quality(frame(rows[:3], TEXT), frame([], "doc_id long, quality int")).collect()
    assert all(r.kept for r in alone)


def test_forest_and_threshold_come_from_every_row(spark):
    values = [f"pmod(xxhash64(id, {i}), 1000) / 1000D AS {f}" for i, f in enumerate(quality.FEATURES)]
    rows = spark.range(30_000).selectExpr("id % 100 AS share", *values)
    forest = quality.grow_forest(rows, np.full(6, 0.1))
    assert forest.expected == quality.steps(300)
    assert quality.calibrate(np.array([0.4, 0.7, 0.9]), np.array([90_000, 1, 0]), np.array([0, 6, 1])) == pytest.approx(0.55)


def test_growing_trees_sends_each_task_only_their_grown_levels(spark, monkeypatch):
    sent = []

    def counted(step, **given):
        sent.append(len(pickle.dumps(given["forest"])))
        return partial(step, **given)

    monkeypatch.setattr(quality, "partial", counted)
    values = [f"pmod(xxhash64(id, {i}), 1000) / 1000D AS {f}" for i, f in enumerate(quality.FEATURES)]
    forest = quality.grow_forest(spark.range(2000).selectExpr("id % 100 AS share", *values), np.full(6, 0.1))
    assert len(sent) == 9 and sum(sent) < 1.5 * len(pickle.dumps(forest))


def test_toxicity_model_passes_through_the_driver_packed(frame):
    rows, labels = toxic_rows()
    assert len(toxicity.learn(frame(rows, TEXT), frame(labels, "doc_id long, toxic int"))) < 1 << 20


def test_url_rules_and_mined_rules(frame, spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/en/", "allow")], "rule string, verdict string")
    urls = ["http://x.A.net/en/1", "http://a.net/de/1?q=/en/", "https://net/", "http://a.net", "http://notnet/", None, "no url", "ftp://b.org?x"]
    urls += [f"http://casino-{i % 7}.lucky.org/{i}" for i in range(30)] + [f"http://h{i}.org/{i}" for i in range(30)] + ["http://lucky.org/"]
    got = {r.page_id: tuple(r)[1:] for r in url_filters.judge_urls(frame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got[0] == ("x.a.net", "/en/1", "a.net/en/", "allow") and got[1] == ("a.net", "/de/1", "net/", "block")
    assert got[2][2:] == ("net/", "block") and got[3] == ("a.net", "", None, "allow") and got[4][2] is None
    assert got[5] == got[6] == ("", "", None, "allow") and got[7] == ("b.org", "", None, "allow")
    assert got[8][2:] == (None, "block") and got[40][2:] == (None, "allow")
    assert url_filters.judge_urls(frame([], "page_id long, url string"), rules).count() == 0


def test_whole_urls_are_labelled_and_compared(frame, spark):
    rules = spark.createDataFrame([("bad.org/", "block")], "rule string, verdict string")
    urls = [f"http://casino-online-free-bonus-slots.example.com/{i}" for i in range(30)]
    urls += [f"http://bad.org/a/b/c/deep/{i}.html" for i in range(30)] + [f"http://h{i}.example.com/a/b/c/{i}" for i in range(30)]
    urls += [f"http://bad.org/{i}/left/right" for i in range(30)] + [f"http://h{i}.net/{side}" for i in range(30) for side in ("left", "right")]
    urls += ["http://open.net/x/y/deep/1", "http://open.net/right/x/left", "http://" + "-".join(f"w{i}" for i in range(40)) + ".net/"]
    got = [r.verdict for r in sorted(url_filters.judge_urls(frame(list(enumerate(urls)), "page_id long, url string"), rules).collect())]
    assert set(got[:30]) == {"block"} and set(got[60:90]) == {"allow"} and set(got[120:180]) == {"allow"}
    assert got[180:] == ["block", "block", "allow"]


def test_clean_urls_do_not_outvote_bad_ones(frame, spark):
    rules = spark.createDataFrame([("bad.org/", "block")], "rule string, verdict string")
    urls = ["http://pills.net/", "http://new.net/deal/x"] + [f"http://bad.org/deal/{i}" for i in range(25)] + [f"http://h.net/{i}" for i in range(30_000)]
    got = url_filters.judge_urls(frame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert {r.page_id for r in got.where("verdict = 'block'").collect()} == set(range(27))


def test_mined_rules_block_what_no_seed_word_marks(frame, spark):
    rules = spark.createDataFrame([("listed.org/", "block")], "rule string, verdict string")
    urls = [f"http://free-casino.example.com/{i}" for i in range(60)] + ["http://free-x.example.com/1", "http://x-free.net/2"]
    urls += [f"http://h{i}.example.com/{i}" for i in range(60)]
    judged = lambda some: [r.verdict for r in sorted(url_filters.judge_urls(frame(list(enumerate(some)), "page_id long, url string"), rules).collect())]
    assert judged(urls) == ["block"] * 62 + ["allow"] * 60
    assert set(judged(urls[60:])) == {"allow"}  # without examples to learn from
