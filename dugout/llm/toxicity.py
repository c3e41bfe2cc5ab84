"""Toxicity scores by a recurrent network over windows of words.

A text is as toxic as its worst passage, so it is read in overlapping windows
and scored by the highest.  Each word enters with two inputs: how much more
often the word itself, and the most telling run of its characters, occur in
toxic than in other texts.  The second finds words that were never seen whole.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm import gru
from dugout.llm import words as W

WINDOW, STRIDE = 32, 16
TOXIC_FROM = 0.7
#: Labelled texts that the network is learnt from, at most, toxic and other.  Texts of up to SAMPLE_BYTES come first; longer
#: ones fill up the sample, whole, while all of a kind take no more than the same number of texts of SAMPLE_BYTES.
TOXIC_SAMPLE, OTHER_SAMPLE, SAMPLE_BYTES = 2_000, 4_000, 20_000
_BUCKETS = 1 << 20
_RUN = 5  # bytes, of which the first may be the gap before the word
_AT_ONCE = 4096
_SAMPLE = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.int32()})


class Inputs(NamedTuple):
    """The words of some texts and where their inputs lie in the tables; word i has runs[i] runs of characters."""

    first: np.ndarray
    word: np.ndarray
    run: np.ndarray
    runs: np.ndarray


class Model(NamedTuple):
    words: np.ndarray
    runs: np.ndarray
    weights: gru.Weights


def locate(texts: W.Texts) -> Inputs:
    """Table positions of each word and of each run of characters in it."""
    words = W.split_words(texts, W.NOT_ALPHANUMERIC)
    data = np.concatenate([[0x20], texts.data, [0] * _RUN]).astype(np.uint64)
    length = words.ends - words.starts
    runs = np.maximum(length - _RUN + 2, 0)  # a run may begin at the gap before the word
    owner = np.repeat(np.arange(len(length)), runs)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + words.starts[owner]
    value = np.where(at == words.starts[owner], np.uint64(0x20), data[at])
    for i in range(1, _RUN):
        value = value << np.uint64(8) | data[at + i]
    return Inputs(words.first, (words.hashes % _BUCKETS).astype(np.int32), (W.mix(value) % _BUCKETS).astype(np.int32), runs.astype(np.int32))


def word_inputs(at: Inputs, words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The two inputs of each word."""
    x = np.zeros((len(at.word), 2), np.float32)
    x[:, 0] = words[at.word]
    if len(at.run):
        some = at.runs > 0
        x[some, 1] = np.maximum.reduceat(runs[at.run], (np.cumsum(at.runs) - at.runs)[some])
    return x


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all words: the text, first word and end of text of each; one for an empty text."""
    length = np.diff(first)
    number = 1 + np.maximum(-(-(length - WINDOW) // STRIDE), 0)
    text = np.repeat(np.arange(len(length)), number)
    start = first[:-1][text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
    return text, start, first[1:][text]


def sequences(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of windows as (step, window, input) and which steps lie within the text."""
    at = start + np.arange(WINDOW)[:, None]
    present = at < end
    padded = np.concatenate([x, np.zeros((1, x.shape[1]), np.float32)])
    return padded[np.where(present, at, len(x))], present


def _log_odds(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int, prior: float = 2.0) -> np.ndarray:
    share = n_toxic / (n_toxic + n_other)
    return np.log((toxic + prior * share) / n_toxic / ((other + prior * (1 - share)) / n_other)).astype(np.float32)


def fit(texts: list[str], toxic: np.ndarray) -> Model | None:
    """Learn the input tables and the network from labelled texts; None unless there are two of either kind."""
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    if min(n_toxic, n_other) < 2:
        return None
    # each text is located twice, as keeping all positions would take many times the texts' own memory
    located = lambda: (locate(W.text_bytes(pa.array([t], pa.string()), lower=True)) for t in texts)
    counts = {kind: np.zeros((2, _BUCKETS), np.float32) for kind in ("word", "run")}
    for at, label in zip(located(), toxic, strict=True):
        for kind, table in counts.items():
            table[int(label), np.unique(getattr(at, kind))] += 1
    tables = lambda less: [_log_odds(np.maximum(c[1] - less[1], 0), np.maximum(c[0] - less[0], 0), n_toxic, n_other) for c in counts.values()]
    # a text must not vouch for its own words, so each kind is read without one text of its kind
    without = {True: tables((0, 1)), False: tables((1, 0))}
    x, present, target = [], [], []
    random = np.random.default_rng(1)
    for at, label in zip(located(), toxic, strict=True):
        inputs = word_inputs(at, *without[bool(label)])
        _, start, end = windows(at.first)
        found, there = sequences(inputs, start, end)
        telling = np.argsort(-found.sum(2).max(0), kind="stable")
        # the worst window of a toxic text; of others the four worst and two at random
        chosen = telling[:1] if label else np.unique(np.append(telling[:4], random.integers(0, len(start), 2)))
        x.append(found[:, chosen])
        present.append(there[:, chosen])
        target.append(np.full(len(chosen), float(label), np.float32))
    weights = gru.train(np.concatenate(x, axis=1), np.concatenate(present, axis=1), np.concatenate(target))
    return Model(*tables((0, 0)), weights)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model learnt from all rows of a task, packed; no row if they don't suffice."""
    sample = pa.Table.from_batches(batches, _SAMPLE).sort_by("doc_id")
    model = fit(sample["text"].to_pylist(), sample["toxic"].to_numpy() == 1)
    if model:
        yield pa.record_batch({"model": [zlib.compress(pickle.dumps(model), 1)]})


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The highest score of any window of each text."""
    at = locate(W.text_bytes(texts, lower=True))
    x = word_inputs(at, model.words, model.runs)
    text, start, end = windows(at.first)
    scores = np.zeros(len(at.first) - 1)
    for i in range(0, len(text), _AT_ONCE):
        some = slice(i, i + _AT_ONCE)
        np.maximum.at(scores, text[some], gru.forward(model.weights, *sequences(x, start[some], end[some]))[0])
    return scores


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def _score(batches: Iterator[pa.RecordBatch], packed: bytes | None) -> Iterator[pa.RecordBatch]:
    model = pickle.loads(zlib.decompress(packed)) if packed else None
    for batch in W.blocks(batches):
        scores = score_texts(batch.column("text"), model) if model else np.zeros(batch.num_rows)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": pa.array(scores, pa.float64()),
                               "predicted": pa.array((scores >= TOXIC_FROM).astype(np.int32))})


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the toxicity of its whole text.

    ``labels`` (doc_id, toxic: 0 or 1) marks some of them.  The network is
    learnt from a bounded sample of them, without those held out.  Returns
    doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7 on).
    Null and empty texts are scored as one window without words; with fewer
    than two toxic or two other labels all scores are 0; repeated rows score
    alike; other columns are ignored.
    """
    return score_with(learn(documents, labels), documents)


def score_with(packed: bytes | None, documents: DataFrame) -> DataFrame:
    """:func:`score_toxicity` by a model that :func:`learn` returned; all scores are 0 without one."""
    rows = documents.select("doc_id", "text", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))
    return rows.mapInArrow(partial(_score, packed=packed), "doc_id long, held_out boolean, score double, predicted int")


def learn(documents: DataFrame, labels: DataFrame) -> bytes | None:
    """The model learnt from labelled texts that are not held out; None if there are too few.

    It stays packed until tasks use it: most of its tables is one value over
    and over, and unpacked they would pass through the driver several times.
    """
    rows = documents.select("doc_id", "text")
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_bytes = F.octet_length("text")
    # of repeated ids, the shortest text
    sizes = (rows.where("text is not null").select("doc_id", n_bytes.alias("n_bytes")).join(known, "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("n_bytes").alias("n_bytes")))
    order = [F.greatest("n_bytes", F.lit(SAMPLE_BYTES)), F.xxhash64("doc_id"), F.col("doc_id")]
    so_far = Window.partitionBy("toxic").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # two texts are needed, however long
    picked = [sizes.where(F.col("toxic") == kind).orderBy(*order).limit(n)
              .withColumns({"total": F.sum("n_bytes").over(so_far), "number": F.count("n_bytes").over(so_far)})
              .where((F.col("total") <= n * SAMPLE_BYTES) | (F.col("number") <= 2))
              for kind, n in ((1, TOXIC_SAMPLE), (0, OTHER_SAMPLE))]
    # a few thousand ids at most, so they go to every task
    sample = (rows.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").where(n_bytes == F.col("n_bytes"))
              .dropDuplicates(["doc_id"]).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")))
    # one task learns from the sample, whose size is bounded, and only the model comes back
    learnt = sample.coalesce(1).mapInArrow(_fit, "model binary").first()
    return bytes(learnt["model"]) if learnt else None
