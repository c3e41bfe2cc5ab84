"""Best-fit packing of documents into training sequences of one size.

Documents are encoded, and those longer than a sequence are cut into full
pieces and a rest.  Packing goes by rounds, each over all pieces that wait and
all sequences with room:

1. both are put in one order, by size from the largest, across all tasks;
2. a sweep over this order gives each piece the smallest room before it that
   no other piece has taken, first within each task and then, where a task has
   no room left, from the tasks before it by rank;
3. sequences get smaller by what they took, and what found no room waits for
   the next round.

A sequence with room for several of the largest pieces offers as many places
at once, so the number of rounds stays near a dozen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm import word_bpe
from dugout.llm import words as W
from dugout.llm.stored import stored

_PIECES = "doc_id long, piece int, start long, length long, ids binary"
_SWEPT = "part int, room boolean, rank long, id long, size long, sequence_id long"


def _cut(batches: Iterator[pa.RecordBatch], path: str, size: int, end: int) -> Iterator[pa.RecordBatch]:
    """Encode each text, close it with ``end`` and cut it into pieces of at most ``size`` ids."""
    encode = word_bpe.load(path).encode
    for batch in W.blocks(batches):
        found: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids")}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.array([*encode(text or ""), end], "<u4")
            for piece, start in enumerate(range(0, len(ids), size)):
                part = ids[start:start + size]
                for name, value in zip(found, (doc_id, piece, start, len(part), part.tobytes()), strict=True):
                    found[name].append(value)
        yield pa.record_batch({"doc_id": pa.array(found["doc_id"], pa.int64()), "piece": pa.array(found["piece"], pa.int32()),
                               "start": pa.array(found["start"], pa.int64()), "length": pa.array(found["length"], pa.int64()),
                               "ids": pa.array(found["ids"], pa.binary())})


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the places and pieces of a task, given from the largest to the smallest.

    Each piece takes the last place that is still free.  Pieces without one
    are numbered in order, places left over from the last to the first.
    """
    part, free, missed = TaskContext.get().partitionId(), [], 0

    def rows(room: bool, found: list[tuple]) -> pa.RecordBatch:
        rank, ids, sizes, sequences = zip(*found, strict=True) if found else ((),) * 4
        return pa.record_batch({"part": pa.array([part] * len(found), pa.int32()), "room": pa.array([room] * len(found), pa.bool_()),
                                "rank": pa.array(rank, pa.int64()), "id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int64()),
                                "sequence_id": pa.array(sequences, pa.int64())})

    for batch in batches:
        found = []
        for room, key, size in zip(*(batch.column(c).to_pylist() for c in ("room", "id", "size")), strict=True):
            if room:
                free.append((key, size))
            elif free:
                found.append((None, key, size, free.pop()[0]))
            else:
                found.append((missed, key, size, None))
                missed += 1
        yield rows(False, found)
    for i in range(0, len(free), 10_000):
        yield rows(True, [(rank, key, size, None) for rank, (key, size) in enumerate(free[::-1][i:i + 10_000], i)])


def link_parts(left: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Which places of earlier tasks the pieces left over in later ones take.

    ``left`` has the number of each task, its pieces without a place and its
    free places.  Returns rows (part, first, last, from_part, from_rank): these
    pieces of a task take places of ``from_part`` one by one.
    """
    free, links = [], []
    for part, pieces, places in sorted(left):
        done = 0
        while done < pieces and free:
            source, rank, number = free.pop()
            taken = min(pieces - done, number)
            links.append((part, done, done + taken, source, rank))
            done += taken
            if taken < number:
                free.append((source, rank + taken, number - taken))
        if places:
            free.append((part, 0, places))
    return links


def _round(waiting: DataFrame, gaps: DataFrame, shortest: int, longest: int) -> DataFrame:
    """One sweep: all waiting pieces (id, length), with the sequence that takes each, or null."""
    spark = waiting.sparkSession
    places = F.greatest(F.lit(1).cast("long"), F.floor(F.col("room") / longest))
    offers = gaps.where(F.col("room") >= shortest).select(
        F.lit(True).alias("room"), F.col("sequence_id").alias("id"), F.floor(F.col("room") / places).alias("size"), F.explode(F.sequence(F.lit(1).cast("long"), places)).alias("place"))
    both = offers.unionByName(waiting.select(F.lit(False).alias("room"), "id", F.col("length").alias("size"), F.lit(0).cast("long").alias("place")))
    order = [F.desc("size"), F.desc("room"), F.asc("id"), F.asc("place")]
    swept = stored(both.repartitionByRange(*order).sortWithinPartitions(*order).select("room", "id", "size").mapInArrow(_sweep, _SWEPT), "packing-sweep")
    left = swept.where("rank is not null").groupBy("part").agg(F.count_if(~F.col("room")), F.count_if("room"))
    links = spark.createDataFrame(link_parts([tuple(r) for r in left.collect()]),  # a row for each task, twice that at most in links
                                  "part int, first long, last long, from_part int, from_rank long")
    far = (swept.where("not room and rank is not null").join(F.broadcast(links), "part").where("rank >= first and rank < last")
           .select(F.col("id").alias("piece_id"), "from_part", (F.col("rank") - F.col("first") + F.col("from_rank")).alias("from_rank")))
    free = swept.where("room").select(F.col("part").alias("from_part"), F.col("rank").alias("from_rank"), F.col("id").alias("far_id"))
    taken = far.join(free, ["from_part", "from_rank"]).select(F.col("piece_id").alias("id"), "far_id")
    return stored(swept.where("not room").join(taken, "id", "left").select(
        "id", F.col("size").alias("length"), F.coalesce("sequence_id", "far_id").alias("sequence_id")), "packing-round")


def best_fit(pieces: DataFrame, size: int) -> DataFrame:
    """A sequence for each of ``pieces`` (id, length up to ``size``), as id, length and sequence_id."""
    spark = pieces.sparkSession
    waiting, placed, opened, progress = pieces, [], 0, True
    gaps = spark.createDataFrame([], "sequence_id long, room long")
    while True:
        n, total, shortest, longest = waiting.agg(F.count("id"), F.sum("length"), F.min("length"), F.max("length")).first()
        if not n:
            break
        room, widest = gaps.agg(F.coalesce(F.sum("room"), F.lit(0)), F.max("room")).first()
        # new sequences for what can't fit by volume, or for everything once the open ones take nothing more
        new = max(-(-(total - room) // size), 0) if progress else -(-total // size)
        # and for pieces that no open sequence has room for: while they wait, rooms offer few places to short ones
        apart = not new and longest > widest
        if apart:
            new = -(-waiting.where(F.col("length") > widest).agg(F.sum("length")).first()[0] // size)
        gaps = gaps.unionByName(spark.range(opened, opened + new).select(F.col("id").alias("sequence_id"), F.lit(size).cast("long").alias("room")))
        opened += new
        result = _round(waiting, gaps, shortest, longest)
        found = result.where("sequence_id is not null")
        used = found.groupBy("sequence_id").agg(F.sum("length").alias("used"))
        # a sequence without room for the shortest piece that waits never takes part again
        gaps = stored(gaps.join(used, "sequence_id", "left").select("sequence_id", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"))
                      .where(F.col("room") >= shortest), "packing-gaps")
        waiting = result.where("sequence_id is null").select("id", "length")
        placed.append(found)
        progress = apart or found.count() * 10 > n
    out = pieces.where("false").withColumn("sequence_id", F.lit(None).cast("long"))
    for found in placed:
        out = out.unionByName(found)
    return out


def pack_documents(documents: DataFrame, path: str, size: int = 4096, end: int = 1) -> DataFrame:
    """Sequences of at most ``size`` tokens for all of ``documents`` (doc_id, text), few of them and each well filled.

    Texts are encoded by the vocabulary file ``path``, and each is closed by the
    id ``end``.  Only documents longer than a sequence are cut, into full
    pieces and a rest.  Returns a row per piece: doc_id, piece (from 0), start
    (ids of the document before it), length, ids (little-endian, 32 bits each),
    sequence_id and offset (its place there; pieces follow without gaps).

    A null or empty text is one piece of the closing id; repeated rows are
    packed each; other columns are ignored; no rows give no sequences.
    """
    cut = documents.select("doc_id", "text").mapInArrow(partial(_cut, path=path, size=size, end=end), _PIECES)
    pieces = stored(cut.withColumn("id", F.monotonically_increasing_id()), "packing-pieces")
    lengths = pieces.select("id", "length")
    full = F.col("length") == size
    # a full piece is a sequence of its own; the others are numbered from 0
    placed = best_fit(lengths.where(~full), size).unionByName(lengths.where(full).withColumn("sequence_id", -1 - F.col("id")))
    before = Window.partitionBy("sequence_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.select("id", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(offsets, "id").drop("id")
