"""Near-duplicate groups by an exact Jaccard join of word shingles.

The join is size-aware.  Two sets can only be similar enough if the rarest
shingles of both (their prefixes) share some.  *Small* sets enumerate all
pairs of shingles within their prefix and meet on equal pairs; *large* sets
put each prefix shingle in an inverted list and scan the lists.  Pairs of
shingles are more selective but grow with the square of the prefix, so the
size that parts small from large is the one with the least estimated cost.

Sets that are equal meet in one class from the start.  Within a list, all
members are first compared with the most typical of them; only members that
this leaves in different groups are compared with each other, so a large group
of near copies costs a few comparisons a member.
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
from dugout.llm.components import connected_components
from dugout.llm.presence import presence_filter, present
from dugout.llm.stored import stored

SHINGLE = 5
SIMILAR = 75  # percent
#: Shingles that occur so often among a few thousand texts count as frequent.
FREQUENT = 3
#: So many shingles are gathered to tell which are frequent.
GATHERED = 2 << 20
#: Cells of the frequency table; a fixed size, whatever the corpus.
CELLS = 1 << 21
#: Largest number of shingles for which pairs are considered.
LARGEST_SMALL = 40


class Sets(NamedTuple):
    """Distinct shingles of consecutive texts, each text's sorted: those of text i are values[first[i]:first[i + 1]]."""

    values: np.ndarray
    first: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def classes(self) -> np.ndarray:
        """One 64-bit id for equal sets; that of the empty set means nothing."""
        if not len(self.values):
            return np.zeros(len(self.first) - 1, np.int64)
        mixed, some = W.mix(self.values), self.sizes() > 0
        total = np.zeros(len(some), np.uint64)
        total[some] = (np.add.reduceat(mixed, self.first[:-1][some]) * np.uint64(3)
                       + np.bitwise_xor.reduceat(mixed, self.first[:-1][some]))
        return W.mix(total + self.sizes().astype(np.uint64)).astype(np.int64)


    def outline(self, i: int) -> bytes:
        """About a bit for each shingle of text i, in a table of its hash modulo a power of two."""
        shingles = self.values[self.first[i]:self.first[i + 1]]
        bits = np.zeros(max(64, 1 << int(np.ceil(np.log2(max(len(shingles), 1) / 1.3)))), bool)
        bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = True
        return np.packbits(bits).tobytes()


def shingle_sets(texts: pa.Array) -> Sets:
    """The distinct shingles of each text as 64-bit hashes.

    A text of fewer words than a shingle has one of all its words, a text
    without words none.
    """
    words = W.split_words(W.text_bytes(texts, lower=True), W.WHITE_SPACE)
    grams = np.append(W.grams(words.hashes, SHINGLE), np.zeros(SHINGLE - 1, np.uint64))[:len(words.hashes)]
    kept = np.zeros(len(grams), bool)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            grams[a:b - SHINGLE + 1].sort()
            kept[a:b - SHINGLE + 1] = True
        elif b > a:
            grams[a], kept[a] = W.grams(words.hashes[a:b], b - a)[0], True
    starts = words.first[:-1][np.diff(words.first) > 0]
    repeated = np.zeros(len(grams), bool)
    repeated[1:] = grams[1:] == grams[:-1]
    repeated[starts] = False
    kept &= ~repeated
    return Sets(grams[kept], np.concatenate([[0], np.cumsum(kept)])[words.first])


def prefix_length(size: int) -> int:
    """How many of its rarest shingles a set needs, to share one with every set that is similar enough."""
    return size - -(-size * SIMILAR // 100) + 1


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text with its class, and between them rows of what :func:`_frequencies` counts."""
    held: list[Sets] = []
    for batch in W.blocks(batches):
        sets = shingle_sets(batch.column("text"))
        held.append(sets)
        empty = sets.sizes() == 0
        yield _class_rows(batch.num_rows, doc_id=batch.column("doc_id"),
                          n_shingles=pa.array(sets.sizes(), pa.int64()),
                          outline=pa.array([sets.outline(i) for i in range(batch.num_rows)], pa.binary()),
                          **{"class": pa.array(sets.classes(), pa.int64(), mask=empty)})
        if sum(len(s.values) for s in held) >= GATHERED:
            yield _frequencies(held)
            held = []
    if held:
        yield _frequencies(held)


def _class_rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch of CLASS_ROWS; columns that are not given are null."""
    types = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "class": pa.int64(),
             "outline": pa.binary(), "kind": pa.string(), "key": pa.int64(), "value": pa.int64()}
    return pa.record_batch({name: columns.get(name, pa.nulls(n, kind)) for name, kind in types.items()})


CLASS_ROWS = "doc_id long, n_shingles long, class long, outline binary, kind string, key long, value long"


def _frequencies(held: list[Sets]) -> pa.RecordBatch:
    """Counts of frequent shingles by cell, and what scanning the lists of sets of each small size would cost."""
    distinct, counts = np.unique(np.concatenate([s.values for s in held]), return_counts=True)
    number, cost = np.zeros(LARGEST_SMALL + 1, np.int64), np.zeros(LARGEST_SMALL + 1, np.int64)
    for sets in held:
        sizes = sets.sizes()
        for i in np.flatnonzero((sizes > 0) & (sizes <= LARGEST_SMALL)):
            lists = counts[np.searchsorted(distinct, sets.values[sets.first[i]:sets.first[i + 1]])]
            number[sizes[i]] += 1
            cost[sizes[i]] += np.sort(lists)[:prefix_length(sizes[i])].sum()
    often = counts >= FREQUENT
    size = np.arange(LARGEST_SMALL + 1)
    kinds = ["frequent"] * int(often.sum()) + ["sets"] * len(size) + ["scanned"] * len(size)
    return _class_rows(len(kinds), kind=pa.array(kinds, pa.string()),
                       key=pa.array(np.concatenate([(distinct[often] % CELLS).astype(np.int64), size, size]), pa.int64()),
                       value=pa.array(np.concatenate([counts[often], number, cost]), pa.int64()))


def cheapest_boundary(sets: np.ndarray, scanned: np.ndarray) -> int:
    """The largest size of small sets, by estimated cost.

    ``sets`` and ``scanned`` give for each size the number of sets and the
    length of the lists that they would scan.  Sets just below the boundary
    also go into the lists, to be found by slightly larger ones.
    """
    size = np.arange(len(sets))
    prefix = np.array([prefix_length(n) for n in size])
    pairs = sets * (prefix + 1) * prefix // 2
    listed = [pairs[size <= b].sum() + scanned[100 * size > SIMILAR * b].sum() for b in size]
    return int(np.argmin(listed))


def _keys(batches: Iterator[pa.RecordBatch], frequency: np.ndarray, boundary: int) -> Iterator[pa.RecordBatch]:
    """Where each class of equal sets can meet others: key, class, size and rank of the key in the prefix."""
    for batch in W.blocks(batches):
        sets, out = shingle_sets(batch.column("text")), []
        often, classes, sizes = frequency[sets.values % CELLS], sets.classes(), sets.sizes()
        for i in np.unique(classes, return_index=True)[1].tolist():  # copies have the same keys
            size = int(sizes[i])
            if not size:
                continue
            # rare shingles first; any fixed order finds all pairs, this one makes short lists
            shingles, n = sets.values[sets.first[i]:sets.first[i + 1]], prefix_length(size)
            rare = shingles[np.argsort(often[sets.first[i]:sets.first[i + 1]], kind="stable")[:n + 1]]
            keys, ranks = [], []
            if size <= boundary:
                one, other = np.triu_indices(len(rare), 1)
                keys.append(W.mix(rare[one] + W.mix(rare[other])))
                ranks.append(other - 1)
            if 100 * size > SIMILAR * boundary:
                keys.append(rare[:n])
                ranks.append(np.arange(n))
            keys = np.concatenate(keys)
            out.append((keys, np.full(len(keys), classes[i]), np.full(len(keys), size), np.concatenate(ranks)))
        if out:
            key, group, size, rank = map(np.concatenate, zip(*out, strict=True))
            yield pa.record_batch({"key": pa.array(key.astype(np.int64)), "class": pa.array(group, pa.int64()),
                                   "size": pa.array(size, pa.int32()), "rank": pa.array(rank, pa.int32())})


def _wanted_sets(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of classes that the filter ``wanted`` lets through."""
    for batch in W.blocks(batches):
        sets = shingle_sets(batch.column("text"))
        classes = sets.classes()
        found = np.flatnonzero(present(wanted, classes) & (sets.sizes() > 0))
        yield pa.record_batch({"class": pa.array(classes[found], pa.int64()), "shingles": pa.array(
            [sets.values[sets.first[i]:sets.first[i + 1]].astype(np.int64) for i in found], pa.list_(pa.int64()))})


#: From the sizes of two sets and the ranks of a shared key, whether they can still be similar enough.
POSSIBLE = (f"100 * least(l.size, r.size) >= {SIMILAR} * greatest(l.size, r.size)"
            f" and {100 + SIMILAR} * least(l.size - l.rank, r.size - r.rank) >= {SIMILAR} * (l.size + r.size)")


def most_shared(a: bytes, b: bytes, size_a: int, size_b: int) -> int:
    """At most so many shingles can two sets share, judging by their outlines."""
    bits = [np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)]
    for i in (0, 1):
        while len(bits[i]) > len(bits[1 - i]):
            bits[i] = bits[i][:len(bits[i]) // 2] | bits[i][len(bits[i]) // 2:]
    only = [int(np.bitwise_count(bits[i] & ~bits[1 - i]).sum()) for i in (0, 1)]
    return min(size_a - only[0], size_b - only[1])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose outlines don't rule them out."""
    for batch in batches:
        pairs = zip(*[batch.column(c).to_pylist() for c in ("of_a", "of_b", "size_a", "size_b")], strict=True)
        kept = [(100 + SIMILAR) * most_shared(a, b, m, n) >= SIMILAR * (m + n) for a, b, m, n in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def similar_classes(texts: DataFrame, counted: DataFrame, outlines: DataFrame) -> DataFrame:
    """All groups of two or more different shingle sets that links connect: node and component (class ids).

    ``texts`` holds the texts, ``counted`` their frequency rows and
    ``outlines`` the outline and size of each class.
    """
    totals = stored(counted.groupBy("kind", "key").agg(F.sum("value").alias("value")), "shingle-frequencies")
    frequency = np.zeros(CELLS, np.uint8)
    cells = totals.where("kind = 'frequent'").selectExpr(
        "cast(key as int) as key", "cast(least(127, 4 * log2(value)) as tinyint) as weight").toArrow()  # at most CELLS rows
    frequency[cells["key"].to_numpy()] = cells["weight"].to_numpy()
    by_size = {kind: np.zeros(LARGEST_SMALL + 1, np.int64) for kind in ("sets", "scanned")}
    for row in totals.where("kind <> 'frequent'").collect():  # two rows for each small size
        by_size[row["kind"]][row["key"]] = row["value"]
    boundary = cheapest_boundary(by_size["sets"], by_size["scanned"])

    keys = texts.mapInArrow(partial(_keys, frequency=frequency, boundary=boundary), "key long, class long, size int, rank int")
    # most keys belong to a single class; the others are short lists of possible partners
    lists = keys.selectExpr("*", "min(class) over (partition by key) as low", "max(class) over (partition by key) as high")
    members = stored(lists.where("low < high").drop("low", "high").distinct(), "shingle-lists")

    # the hub of a list has the fewest rare shingles of its own before the shared one, so it is closest to the others
    hubs = members.groupBy("key").agg(F.min_by(F.struct("class", "size", "rank"), F.struct("rank", F.xxhash64("class"))).alias("hub"))
    hubs = hubs.select("key", "hub.*")
    near = _similar(members.alias("l").join(hubs.alias("r"), F.expr(f"l.key = r.key and l.class <> r.class and {POSSIBLE}")), texts, outlines)
    groups = connected_components(near)

    grouped = stored(members.join(groups, F.col("class") == F.col("node"), "left")
                     .select("key", "class", "size", "rank", F.coalesce("component", "class").alias("part")), "shingle-lists")
    apart = F.expr(f"l.key = r.key and l.class < r.class and l.part <> r.part and {POSSIBLE}")
    rest = _similar(grouped.alias("l").join(grouped.alias("r"), apart), texts, outlines)
    return connected_components(near.unionByName(rest))


def _similar(candidates: DataFrame, texts: DataFrame, outlines: DataFrame) -> DataFrame:
    """Those distinct pairs (a, b) among ``candidates`` (l.class, r.class) whose sets are similar enough."""
    pairs = candidates.select(F.expr("least(l.class, r.class) as a"), F.expr("greatest(l.class, r.class) as b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(outlines.select(F.col("class").alias(side), F.col("outline").alias(f"of_{side}"),
                                           F.col("n_shingles").alias(f"size_{side}")), side)
    pairs = stored(pairs.mapInArrow(_likely, "a long, b long"), "shingle-candidates")
    wanted = presence_filter(pairs.select(F.explode(F.array("a", "b")).alias("class")), "class")
    sets = texts.mapInArrow(partial(_wanted_sets, wanted=wanted), "class long, shingles array<long>").dropDuplicates(["class"])
    a = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(a, "a").join(b, "b").withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    return stored(both.where(100 * F.col("shared") >= SIMILAR * (F.size("of_a") + F.size("of_b") - F.col("shared")))
                  .select("a", "b"), "shingle-links")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its group of near copies.

    Two texts are linked if the sets of their distinct 5-word shingles have a
    Jaccard similarity of at least 0.75; a text of fewer words is one
    shingle.  Returns doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to.  A text without words, or null, is linked with
    nothing.  Repeated rows are equal texts; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    classes = stored(documents.mapInArrow(_classes, CLASS_ROWS), "shingle-classes")
    rows = classes.where("kind is null").select("doc_id", "n_shingles", "class")
    outlines = classes.where("class is not null").select("class", "outline", "n_shingles").dropDuplicates(["class"])
    groups = similar_classes(documents.select("text"), classes.where("kind is not null").select("kind", "key", "value"), outlines)
    first = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    named = first.join(groups, F.col("class") == F.col("node"), "left") \
        .select("class", "first", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id")
    linked = rows.where("class is not null").join(named, "class").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(rows.where("class is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
