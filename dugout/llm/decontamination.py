"""Benchmark decontamination by winnowing.

From every run of ten consecutive words, documents and benchmark items both
keep the word k-gram with the smallest hash.  A run that occurs in both leaves
the same k-gram on either side, so joining these fingerprints finds every
shared run; each match is then extended word by word to its full length.
Items of fewer than ten words are matched whole, with shorter k-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.llm.presence import presence_filter, present
from dugout.llm.stored import stored

SPAN = 10
_AROUND = "array<string>"


def gram_size(span: int) -> int:
    return (span + 1) // 2


def winnow(words: W.Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams kept from every run of ``span`` words (all of equal smallest ones)."""
    size = gram_size(span)
    grams, runs = W.grams(words.hashes, size), len(words.hashes) - span + 1
    if runs <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    whole = text_end[:runs] - np.arange(runs) >= span  # runs within one text
    lowest = grams[:runs].copy()
    for i in range(1, span - size + 1):
        np.minimum(lowest, grams[i:i + runs], out=lowest)
    kept = np.zeros(len(grams), bool)
    for i in range(span - size + 1):
        kept[i:i + runs] |= whole & (grams[i:i + runs] == lowest)
    at = np.flatnonzero(kept)
    return at, grams[at].astype(np.int64)


def _around(texts: W.Texts, words: W.Words, text: int, at: int) -> tuple[int, list[str]]:
    """The words near position ``at``, as far as a run through it can reach, and where they start."""
    start, end = max(int(words.first[text]), at - SPAN), min(int(words.first[text + 1]), at + 2 * SPAN)
    spans = zip(words.starts[start:end], words.ends[start:end], strict=True)
    return start, [texts.data[a:b].tobytes().decode() for a, b in spans]


def _document_fingerprints(batches: Iterator[pa.RecordBatch], spans: list[int], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each document, with those of its fingerprints that the benchmark may have."""
    for batch in W.blocks(batches):
        texts = W.text_bytes(batch.column("text"), lower=True)
        words = W.split_words(texts, W.NOT_ALPHANUMERIC)
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for span in spans:
            at, grams = winnow(words, span)
            passed = present(wanted, grams)
            for p, gram in zip(at[passed], grams[passed], strict=True):
                text = int(np.searchsorted(words.first, p, "right")) - 1
                start, around = _around(texts, words, text, int(p))
                found[text].append({"gram": int(gram), "first": start - int(words.first[text]), "at": int(p) - start,
                                    "around": around})
        yield pa.record_batch({
            "row": batch.column("row"), "doc_id": batch.column("doc_id"),
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "found": pa.array(found, pa.list_(pa.struct({"gram": pa.int64(), "first": pa.int64(), "at": pa.int64(),
                                                         "around": pa.list_(pa.string())})))})


def _passage_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.blocks(batches):
        out = []
        for passage, text in zip(batch.column("passage"), batch.column("text"), strict=True):
            texts = W.text_bytes(pa.array([text], pa.string()), lower=True)
            words = W.split_words(texts, W.NOT_ALPHANUMERIC)
            span = min(SPAN, len(words.hashes))
            for at, gram in zip(*winnow(words, span), strict=True) if span else ():
                start, around = _around(texts, words, 0, int(at))
                out.append((int(gram), passage.as_py(), span, int(at) - start, around))
        if out:
            gram, passage, span, at, around = zip(*out, strict=True)
            yield pa.record_batch({"gram": pa.array(gram, pa.int64()), "passage": pa.array(passage, pa.int64()),
                                   "span": pa.array(span, pa.int64()), "passage_at": pa.array(at, pa.int64()),
                                   "passage_around": pa.array(around, pa.list_(pa.string()))})


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow each match in both directions while the words agree; keep those as long as the passage asks."""
    for batch in batches:
        kept = []
        for r in batch.to_pylist():
            here, there, i, j = r["around"], r["passage_around"], r["at"], r["passage_at"]
            back = 0
            while back < min(i, j) and here[i - back - 1] == there[j - back - 1]:
                back += 1
            ahead = 0
            while ahead < min(len(here) - i, len(there) - j) and here[i + ahead] == there[j + ahead]:
                ahead += 1
            if back + ahead >= r["span"] and ahead:
                kept.append((r["row"], r["passage"], r["first"] + i - back, r["first"] + i + ahead))
        if kept:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*kept, strict=True)], ["row", "passage", "start", "end"])


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    A word is hit if it lies in any run of ten words (of all words, for a
    shorter item) that an item has too.  Returns doc_id, n_words, n_hit,
    n_items (items with a shared run), items_sha256 (their ids, sorted as
    strings and joined by commas) and contaminated.  Null and empty texts have
    no words and share nothing; an item without an id still marks words;
    repeated documents are judged one by one, repeated item ids count once;
    other columns are ignored.
    """
    # copies of an item are matched once
    passages = stored(benchmark.where("text is not null").groupBy("text")
                      .agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
                      .withColumn("passage", F.monotonically_increasing_id()), "benchmark-passages")
    prints = stored(passages.select("passage", "text").mapInArrow(
        _passage_fingerprints, f"gram long, passage long, span long, passage_at long, passage_around {_AROUND}"),
        "benchmark-fingerprints")
    spans = [r["span"] for r in prints.select("span").distinct().collect()]  # ten values at most
    found = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        partial(_document_fingerprints, spans=spans, wanted=presence_filter(prints, "gram")),
        f"row long, doc_id long, n_words long, found array<struct<gram:long,first:long,at:long,around:{_AROUND}>>"),
        "document-fingerprints")
    runs = stored(found.select("row", F.inline("found")).join(prints, "gram")
                  .mapInArrow(_extend, "row long, passage long, start long, end long").distinct(), "shared-runs")

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hit = (runs.select("row", "start", "end").distinct()
           .withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
           .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "covered"))).alias("n_hit")))
    # documents that share the same passages have the same items, which are put together once
    shared = runs.groupBy("row").agg(F.sort_array(F.collect_set("passage")).alias("passages"))
    items = (shared.select("passages").distinct().select("passages", F.explode("passages").alias("passage"))
             .join(passages.select("passage", "ids"), "passage")
             .groupBy("passages").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))
             .select("passages", F.size("ids").cast("long").alias("n_items"), F.array_join("ids", ",").alias("ids")))
    none = F.lit("")
    return (found.select("row", "doc_id", "n_words").join(hit.join(shared, "row").join(items, "passages"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.sha2(F.coalesce("ids", none), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated")))
