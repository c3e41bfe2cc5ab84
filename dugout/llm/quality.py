"""Quality rules judged by an isolation forest.

Two fixed rules reject texts that are too short or mostly repeat themselves.
The others are judged by how unusual the statistics of all rules are together:
random splits part a text that stands out from the rest after few steps.  From
which score on a text is rejected is learnt from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.llm.stored import stored

SYMBOLS = W.byte_set(*[(ord(c), ord(c)) for c in "#*$%&|<>"])
_CAPITALS = W.byte_set((0x41, 0x5A))
_MARKS = W.byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
WINDOW = 3
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_lines", "n_capitals", "n_marks"]
FEATURES = ["length", "symbols", "capitals", "marks", "repeated", "again"]
_LOW, _HIGH = [f"low_{f}" for f in FEATURES], [f"high_{f}" for f in FEATURES]
TREES = 100


def rule_statistics(texts: W.Texts) -> dict[str, np.ndarray]:
    """What the rules count in each text."""
    data, offsets = texts
    words = W.split_words(texts, W.WHITE_SPACE)
    within = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    in_word = ~W.WHITE_SPACE[data] & (data & 0xC0 != 0x80)  # one byte of each character

    # a line goes up to the next one, without the newline between them
    starts = np.unique(np.concatenate([np.flatnonzero(data == 0x0A) + 1, offsets[:-1]]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(offsets, starts, "right") - 1
    lines = W.span_hashes(data, starts, ends)
    distinct = np.unique(W.mix(lines + W.mix(text.astype(np.uint64))), return_index=True)[1]
    n_lines = np.bincount(text, minlength=len(offsets) - 1)

    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    grams = W.grams(words.hashes, WINDOW)
    whole = np.flatnonzero(owner[:len(grams)] == owner[WINDOW - 1:]) if len(grams) else np.zeros(0, np.int64)
    _, same, count = np.unique(W.mix(grams[whole] + W.mix(owner[whole].astype(np.uint64))), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(owner), bool)
    again = whole[count[same] > 1]
    for i in range(WINDOW):
        repeated[again + i] = True
    return {"n_words": np.diff(words.first), "word_chars": within(in_word), "n_symbols": within(SYMBOLS[data]),
            "n_dup_lines": n_lines - np.bincount(text[distinct], minlength=len(offsets) - 1),
            "n_repeat_words": np.bincount(owner[repeated], minlength=len(offsets) - 1),
            "n_lines": n_lines, "n_capitals": within(_CAPITALS[data]), "n_marks": within(_MARKS[data])}


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """The statistics as shares, which don't depend on a text's length; one row a text."""
    s = {name: np.asarray(values, float) for name, values in s.items()}
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.stack([np.minimum(s["word_chars"] / words, 30) / 30, s["n_symbols"] / chars, s["n_capitals"] / chars,
                     s["n_marks"] / chars, s["n_repeat_words"] / words, s["n_dup_lines"] / np.maximum(s["n_lines"], 1)], axis=1)


class Forest(NamedTuple):
    """Isolation trees as arrays, a row a tree; node k parts into 2k+1 and 2k+2."""

    feature: np.ndarray  # what the node splits on, -1 at a leaf
    split: np.ndarray
    length: np.ndarray | None  # steps from the root to a leaf, and those its rows would still need
    expected: float  # of an ordinary row


def steps(n: int) -> float:
    """The mean number of random splits that single out one of ``n`` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def _leaves(forest: Forest, tree: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
    """The node at which each row ends in its tree."""
    node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
    while (inner := forest.feature[tree, node] >= 0).any():
        at = (tree if np.isscalar(tree) else tree[inner]), node[inner]
        node[inner] = 2 * at[1] + 1 + (rows[every[inner], forest.feature[at]] >= forest.split[at])
    return node


def _extents(batches: Iterator[pa.RecordBatch], forest: Forest, copies: int, first: int) -> Iterator[pa.RecordBatch]:
    """Number and range of the rows that end at each node from ``first`` on, for each batch."""
    trees, nodes = forest.feature.shape
    for batch in batches:
        rows = np.stack([batch.column(f).to_numpy() for f in FEATURES], axis=1)
        tree = (batch.column("share").to_numpy()[:, None] + np.arange(copies)).ravel() % trees
        rows = np.repeat(rows, copies, axis=0)
        key = tree * nodes + _leaves(forest, tree, rows)
        key, rows = key[here := key % nodes >= first], rows[here]
        if len(key):
            order = np.argsort(key, kind="stable")
            key, starts, counts = np.unique(key[order], return_index=True, return_counts=True)
            ends = [*np.minimum.reduceat(rows[order], starts).T, *np.maximum.reduceat(rows[order], starts).T]
            yield pa.record_batch([pa.array(key), pa.array(counts), *map(pa.array, ends)], ["node", "n", *_LOW, *_HIGH])


def grow_forest(ordinary: DataFrame, scale: np.ndarray, trees: int = TREES, least: int = 256, widen: float = 0.5, seed: int = 1) -> Forest:
    """Random trees over all rows of ``ordinary`` (FEATURES, and share: a number below ``trees``).

    Each tree grows from a share of the rows, and each row takes part in one
    tree at least, or in more where trees would have under ``least`` rows.  Spark
    finds the range of the rows at every node of a level, so only these ranges
    are held here.  Splits also fall beyond the rows' range, by ``widen`` of it
    or of ``scale``, a distance that counts as small in each column; so rows
    unlike all of these part from them early, even in a column where these agree.
    """
    random, total = np.random.default_rng(seed), ordinary.count()
    copies = min(trees, -(-least * trees // max(total, 1)))
    depth = int(np.ceil(np.log2(max(2, min(least, total)))))
    nodes = 2 ** (depth + 1) - 1
    reached = np.floor(np.log2(np.arange(nodes) + 1))
    forest = Forest(np.full((trees, nodes), -1, np.int16), np.zeros((trees, nodes)), np.tile(reached, (trees, 1)), max(steps(total * copies / trees), 1.0))
    ranges = [*[F.min(c).alias(c) for c in _LOW], *[F.max(c).alias(c) for c in _HIGH]]
    kinds = ", ".join(f"{c} double" for c in [*_LOW, *_HIGH])
    for at in range(depth + 1):
        # tasks get the levels grown so far, without what only scores need: whole trees would pass through the driver at each level
        reach = 2 ** (at + 1) - 1
        grown = forest._replace(feature=forest.feature[:, :reach], split=forest.split[:, :reach], length=None)
        found = ordinary.mapInArrow(partial(_extents, forest=grown, copies=copies, first=2 ** at - 1), f"node long, n long, {kinds}")
        found = found.groupBy("node").agg(F.sum("n").alias("n"), *ranges).toPandas().sort_values("node")
        lows, highs = found[_LOW].to_numpy(), found[_HIGH].to_numpy()
        for key, n, low, high in zip(found["node"], found["n"], lows, highs, strict=True):
            place = divmod(int(key), reach)
            forest.length[place] = at + steps(n)
            if at == depth or n < 2 or not scale.any():
                continue
            feature = random.choice(np.flatnonzero(scale))
            beyond = widen * max(high[feature] - low[feature], scale[feature])
            forest.feature[place], forest.split[place] = feature, random.uniform(low[feature] - beyond, high[feature] + beyond)
    return forest


def isolation(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """How unusual each row is, from 0 to 1: ordinary rows lie near or below 0.5."""
    total = np.zeros(len(rows))
    for tree, length in enumerate(forest.length):
        total += length[_leaves(forest, tree, rows)]
    return 2.0 ** (-total / len(forest.feature) / forest.expected)


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, loss: float = 5.0) -> float:
    """The score from which on rejecting costs least, if a lost good row weighs ``loss`` times a kept bad one.

    ``good`` and ``bad`` are the numbers of rows with each of the ``scores``.
    """
    order = np.argsort(-scores)
    gain = np.cumsum(bad[order] - loss * good[order])
    if not len(gain) or gain.max() <= 0:
        return np.inf
    last = int(np.argmax(gain))
    following = scores[order[last + 1]] if last + 1 < len(order) else 0.0
    return float(scores[order[last]] + following) / 2


_COUNTS = [*RULES, *EXTRA]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.blocks(batches):
        counts = rule_statistics(W.text_bytes(batch.column("text")))
        yield pa.record_batch([batch.column("doc_id"), *[pa.array(counts[c], pa.int64()) for c in _COUNTS]], ["doc_id", *_COUNTS])


def _judge(batches: Iterator[pa.RecordBatch], forest: Forest | None, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {c: batch.column(c).to_numpy() for c in _COUNTS}
        words = counts["n_words"]
        failed = (words < 50) | (100 * counts["n_repeat_words"] > 50 * words)
        score = isolation(forest, features(counts)) if forest else np.zeros(len(words))
        yield pa.record_batch([batch.column("doc_id"), *[batch.column(c) for c in RULES], pa.array(failed), pa.array(score),
                               pa.array(~failed & (score < threshold))], ["doc_id", *RULES, "base_failed", "anomaly", "kept"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = features({c: batch.column(c).to_numpy() for c in _COUNTS})
        yield pa.record_batch([batch.column("share"), batch.column("good"), *map(pa.array, values.T)], ["share", "good", *FEATURES])


def _scores(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.stack([batch.column(f).to_numpy() for f in FEATURES], axis=1)
        yield pa.record_batch([batch.column("good"), pa.array(isolation(forest, rows).round(4))], ["good", "score"])


def learn(labelled: DataFrame) -> tuple[Forest | None, float]:
    """Forest and threshold from all ``labelled`` rows (counts, share, good); none without rows of both kinds."""
    kinds = ", ".join(f"{f} double" for f in FEATURES)
    rows = stored(labelled.mapInArrow(_features, f"share long, good boolean, {kinds}"), "labelled-features")
    seen = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), *[F.stddev_pop(f).alias(f) for f in FEATURES]).first()
    if not seen.good or not seen.bad:
        return None, np.inf
    forest = grow_forest(rows.where("good"), np.array([seen[f] for f in FEATURES]) / 10)
    # one row for each of the 10,001 scores that four digits can tell apart
    found = (rows.mapInArrow(partial(_scores, forest=forest), "good boolean, score double").groupBy("score")
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas())
    return forest, calibrate(*[found[c].to_numpy() for c in ("score", "good", "bad")])


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its rule counts and whether it is kept.

    ``labels`` (doc_id, quality: 1 good, 0 bad) marks some of them; all
    that pass the fixed rules are learnt from.  Without labels of both kinds
    only the fixed rules reject.  Returns doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or over half of them in repeated three-word windows),
    anomaly (0 to 1) and kept.  Null and empty texts have no words and fail;
    repeated rows are judged alike; other columns are ignored.
    """
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    statistics = stored(documents.select("doc_id", "text").mapInArrow(_statistics, f"doc_id long, {counts}"), "rule-statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = F.pmod(F.xxhash64("doc_id", *_COUNTS), F.lit(TREES)).alias("share")
    forest, threshold = learn(statistics.where("n_words >= 50 and 100 * n_repeat_words <= 50 * n_words").join(known, "doc_id")
                              .select(share, (F.col("quality") == 1).alias("good"), *_COUNTS))
    return statistics.mapInArrow(partial(_judge, forest=forest, threshold=threshold),
                                 f"doc_id long, {', '.join(f'{c} long' for c in RULES)}, base_failed boolean, anomaly double, kept boolean")
