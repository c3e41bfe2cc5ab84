"""Alignment of two tokenizers over a corpus.

Both tokenizers cut a text into pieces that put together are the text again.
Where pieces of both end at the same byte, the text is cut into groups; tokens
of one group stand for the same stretch of text and are linked.  How many
documents link a pair of ids tells which id of one vocabulary corresponds to
which of the other.

Copies of a text are brought together by the full text and aligned once; pair
counts weigh a text by its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import tokenizers as T
from dugout.llm import words as W
from dugout.llm.copies import join_to_copies
from dugout.llm.stored import stored

#: At most so many frequent pairs travel to every task; the others are joined.
FREQUENT = 1 << 20
#: Pairs that a task gathers before it adds them up and hands them on.
GATHERED = 1 << 22


class Side(NamedTuple):
    """The tokens of some texts by one tokenizer: their ids, where each ends, and how many each text has."""

    ids: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray


class Pairs(NamedTuple):
    """Distinct id pairs in ascending order, how many documents link each, and whether none of its first id has more."""

    codes: np.ndarray
    counts: np.ndarray
    best: np.ndarray


class Vocabulary(NamedTuple):
    """The bytes of each id: data[first[i]:first[i] + length[i]]."""

    data: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Vocabulary:
        length = np.array([len(p) for p in pieces], np.int64)
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(length) - length, length)

    def write(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of ``ids`` put together, and where each ends."""
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[ids] - (ends - length), length)].tobytes(), ends


@cache
def vocabulary(path: str) -> Vocabulary:
    pieces = T.load(path).pieces
    return Vocabulary.of([pieces.get(i, b"") for i in range(max(pieces) + 1)])


@cache
def decimals(path: str, more: str, last: str) -> Vocabulary:
    """Every id as a number followed by ``more``, and then by ``last``."""
    return Vocabulary.of([f"{i}{mark}".encode() for mark in (more, last) for i in range(len(vocabulary(path).length))])


def encode_both(texts: list[str], paths: tuple[str, str]) -> tuple[list[int], Side, Side]:
    """Which texts both tokenizers give back unchanged, and the tokens of these by either."""
    first, second = (T.load(path) for path in paths)
    # the second tokenizer puts a space before a text, so the first gets one too
    tokens = [[first.encode_plain(f" {t}") if t else [] for t in texts], [second.encode_plain(t) if t else [] for t in texts]]
    wanted = [f" {t}".encode() for t in texts]
    kept = [bool(t) for t in texts]
    for path, ids in zip(paths, tokens, strict=True):
        counts = np.array([len(i) for i in ids], np.int64)
        data, ends = vocabulary(path).write(np.array([i for some in ids for i in some], np.int64))
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        kept = [ok and data[a:b] == text for ok, a, b, text in zip(kept, edges[:-1], edges[1:], wanted, strict=True)]
    whole = [i for i, ok in enumerate(kept) if ok]
    sides = []
    for path, ids in zip(paths, tokens, strict=True):
        flat = np.array([t for i in whole for t in ids[i]], np.int64)
        sides.append(Side(flat, np.cumsum(vocabulary(path).length[flat]), np.array([len(ids[i]) for i in whole], np.int64)))
    return whole, *sides


def group_numbers(first: Side, second: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of each token of either side, and the number of groups up to the end of each text."""
    common = np.intersect1d(first.ends, second.ends, assume_unique=True)
    ends = first.ends[np.cumsum(first.per_text) - 1]
    return np.searchsorted(common, first.ends), np.searchsorted(common, second.ends), np.searchsorted(common, ends) + 1


def write_groups(first: Side, second: Side, a: np.ndarray, b: np.ndarray, paths: tuple[str, str]) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2;``, and where each group ends in it."""
    n = int(a[-1]) + 1 if len(a) else 0
    n_a, n_b = np.bincount(a, minlength=n), np.bincount(b, minlength=n)
    names = [decimals(paths[0], ",", "|"), decimals(paths[1], ",", ";")]
    both = Vocabulary(np.concatenate([v.data for v in names]), np.concatenate([names[0].first, names[1].first + len(names[0].data)]),
                      np.concatenate([v.length for v in names]))
    words = np.empty(len(a) + len(b), np.int64)
    last = [np.append(g[1:] != g[:-1], True) for g in (a, b)] if n else [np.zeros(0, bool)] * 2
    words[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[a]] = first.ids + last[0] * (len(names[0].length) // 2)
    words[np.arange(len(b)) + np.cumsum(n_a)[b]] = len(names[0].length) + second.ids + last[1] * (len(names[1].length) // 2)
    data, ends = both.write(words)
    return data, ends[np.cumsum(n_a + n_b) - 1]


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(values, starts)


def linked_pairs(first: Side, second: Side, a: np.ndarray, b: np.ndarray, groups: np.ndarray,
                 sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct id pairs of each text, the text of each, and how often it is linked there."""
    # equal ids of a group come together first, so a long group of few ids makes few pairs
    (ka, na), (kb, nb) = _sums(a * sizes[0] + first.ids, np.ones(len(a), np.int64)), _sums(b * sizes[1] + second.ids, np.ones(len(b), np.int64))
    group = ka // sizes[0]
    start = np.searchsorted(kb, group * sizes[1])
    width = np.searchsorted(kb, (group + 1) * sizes[1]) - start
    left = np.repeat(np.arange(len(ka)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + start[left]
    text = np.searchsorted(groups, group, "right")[left]
    space = sizes[0] * sizes[1]
    keys, times = _sums(text * space + ka[left] % sizes[0] * sizes[1] + kb[right] % sizes[1], na[left] * nb[right])
    return keys % space, keys // space, times


def _align(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Tokens, groups and links of each distinct text."""
    sizes = tuple(len(vocabulary(path).length) for path in paths)
    for batch in W.blocks(batches, size=W.BLOCK_BYTES // 4):
        n = batch.num_rows
        whole, first, second = encode_both(batch.column("text").to_pylist(), paths)
        numbers = {c: np.zeros(n, np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
        digests, pairs, times = [""] * n, [b""] * n, [b""] * n
        if whole:
            a, b, groups = group_numbers(first, second)
            numbers["n_a"][whole], numbers["n_b"][whole], numbers["n_groups"][whole] = first.per_text, second.per_text, np.diff(groups, prepend=0)
            written, ends = write_groups(first, second, a, b, paths)
            codes, text, linked = linked_pairs(first, second, a, b, groups, sizes)
            edges = np.searchsorted(text, np.arange(len(whole) + 1)).tolist()
            start = 0
            for k, (i, end) in enumerate(zip(whole, ends[groups - 1].tolist(), strict=True)):
                digests[i] = hashlib.sha256(written[start:end - 1]).hexdigest()
                start, some = end, slice(edges[k], edges[k + 1])
                pairs[i], times[i] = codes[some].tobytes(), linked[some].tobytes()
                numbers["n_links"][i] = linked[some].sum()
        yield pa.record_batch({"digest": batch.column("digest"), "copies": batch.column("copies"), **{c: pa.array(v) for c, v in numbers.items()},
                               "groups_sha256": pa.array(digests, pa.string()), "pairs": pa.array(pairs, pa.binary()),
                               "times": pa.array(times, pa.binary())})


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows in one array, and how many each row has."""
    texts = W.text_bytes(column)
    return np.frombuffer(texts.data.tobytes(), np.int64), np.diff(texts.offsets) // 8


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that link each pair, added up as far as a task sees them."""
    def added() -> pa.RecordBatch:
        codes, counts = _sums(np.concatenate([c for c, _ in gathered]), np.concatenate([n for _, n in gathered]))
        return pa.record_batch({"pair": pa.array(codes), "n": pa.array(counts)})

    gathered = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for batch in W.blocks(batches, "pairs"):
        codes, per_text = _flat(batch.column("pairs"))
        gathered.append((codes, np.repeat(batch.column("copies").to_numpy(), per_text)))
        if sum(len(c) for c, _ in gathered) > GATHERED:
            yield added()
            del gathered[1:]
    yield added()


def _measure(batches: Iterator[pa.RecordBatch], pairs: Pairs) -> Iterator[pa.RecordBatch]:
    """What the frequent pairs add to the measures of each text."""
    for batch in W.blocks(batches, "pairs"):
        codes, per_text = _flat(batch.column("pairs"))
        times, text = _flat(batch.column("times"))[0], np.repeat(np.arange(batch.num_rows), per_text)
        at = np.minimum(np.searchsorted(pairs.codes, codes), len(pairs.codes) - 1)
        known = pairs.codes[at] == codes
        sums = {"count_sum": times * pairs.counts[at], "n_best": times * pairs.best[at]}
        yield pa.record_batch({"digest": batch.column("digest"), **{
            name: pa.array(_per_text(np.where(known, values, 0), text, batch.num_rows)) for name, values in sums.items()}})


def _per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[np.searchsorted(text, np.arange(n + 1))])


def _rare_pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The links of each text whose pair is not a frequent one."""
    for batch in W.blocks(batches, "pairs"):
        codes, per_text = _flat(batch.column("pairs"))
        rare = np.flatnonzero(frequent[np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)] != codes)
        text = np.repeat(np.arange(batch.num_rows), per_text)[rare]
        yield pa.record_batch({"digest": batch.column("digest").take(pa.array(text)), "pair": pa.array(codes[rare]),
                               "times": pa.array(_flat(batch.column("times"))[0][rare])})


def count_pairs(aligned: DataFrame, second_size: int) -> DataFrame:
    """Each linked pair (first id * second_size + second id) with its count and whether its first id has no better one."""
    counts = stored(aligned.select("copies", "pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("count")),
                    "token-pairs")
    first = F.floor(F.col("pair") / second_size)
    # one row for each id of a vocabulary
    best = counts.groupBy(first.alias("a")).agg(F.max("count").alias("highest"))
    return counts.join(F.broadcast(best), first == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def frequent_from(counts: DataFrame, at_most: int) -> int:
    """The smallest power of two that at most ``at_most`` counts reach."""
    total, least = 0, 64
    for row in counts.groupBy(F.floor(F.log2("count")).alias("b")).count().orderBy(F.desc("b")).collect():  # 64 rows at most
        total += row["count"]
        if total > at_most:
            break
        least = row["b"]
    return 2 ** min(least, 62)


def _measures(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """n_best and count_sum of each distinct text."""
    least = frequent_from(pairs, FREQUENT)
    rows = pairs.where(F.col("count") >= least).toArrow().sort_by("pair")  # at most FREQUENT rows
    none = np.array([-1], np.int64)
    frequent = Pairs(np.append(none, rows["pair"].to_numpy()), np.append(none, rows["count"].to_numpy()), np.append(False, rows["best"].to_numpy()))
    measured = aligned.select("digest", "pairs", "times").mapInArrow(partial(_measure, pairs=frequent), "digest binary, count_sum long, n_best long")
    if least == 1:
        return measured
    rare = (aligned.select("digest", "pairs", "times").mapInArrow(partial(_rare_pairs, frequent=frequent.codes), "digest binary, pair long, times long")
            .join(pairs.where(F.col("count") < least), "pair")
            .select("digest", (F.col("times") * F.col("count")).alias("count_sum"), (F.col("times") * F.col("best").cast("long")).alias("n_best")))
    return measured.unionByName(rare).groupBy("digest").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))


def align_tokenizers(documents: DataFrame, first: str, second: str) -> DataFrame:
    """How two tokenizers, given by their vocabulary files, cut each text of ``documents`` (doc_id, text).

    ``first`` is a byte-level vocabulary and ``second`` one that puts a space
    before each text.  Returns for every row: doc_id, n_a and n_b (tokens),
    n_groups, n_links (pairs of tokens that share a group), n_best (links whose
    pair is in no fewer documents than any other pair of its first id),
    count_sum (of the documents that link each link's pair) and groups_sha256
    (of the groups as ``a1,a2|b1;a3|b2,b3``).

    Special strings in a text are text like any other.  A text that is null or
    empty, or that either tokenizer doesn't give back unchanged, has no tokens:
    zeros and an empty string.  Repeated rows count each; other columns are
    ignored.
    """
    paths = (first, second)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    aligned = stored(texts.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("text", digest, "copies").mapInArrow(
        partial(_align, paths=paths), "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs binary, times binary"), "token-alignment")
    measures = _measures(aligned, count_pairs(aligned, len(vocabulary(second).length)))
    found = stored(aligned.drop("pairs", "times").join(measures, "digest"), "alignment-measures")
    return join_to_copies(texts.select("doc_id", digest), found).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
