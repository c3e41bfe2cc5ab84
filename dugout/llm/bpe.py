"""BPE encoding and decoding through a table of distinct words.

The tokenizer's splitter cuts a text into words that are encoded one by one,
so a corpus needs each distinct word encoded only once.  Spark gathers the
distinct words of all texts with their counts and encodes those that repeat.
The ids of frequent words, a table of bounded size, travel to every task; the
other repeated words are joined back to their texts by position, and a word
that no other text has is encoded where it stands.  Decoding looks up the
piece of every id.
"""

from __future__ import annotations

import bz2
import hashlib
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import tokenizers as T
from dugout.llm import words as W
from dugout.llm.presence import presence_filter, present
from dugout.llm.stored import stored

#: At most so many frequent words travel to every task.
FREQUENT = 1 << 20
#: Bytes of distinct words and their counts that a task gathers before it hands them on.
GATHERED = 64 << 20
#: 64-bit words of the filter that tells repeated words, four megabytes.
REPEATED_CELLS = 1 << 19
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")


def split_pieces(texts: W.Texts, classes: np.ndarray, special: tuple[str, ...] = ()) -> W.Words:
    """The words that a byte-level vocabulary encodes one by one; together they are the whole text.

    A word is a run of letters, of numbers or of other signs, each with the
    space before it, a run of white space, an English contraction, or a
    special string.
    """
    data, offsets = texts
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.zeros(len(code) + 1, np.int64)  # where each character starts
    np.cumsum(1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), out=at[1:])
    edges = np.searchsorted(at, offsets)
    marks = [m for s in special for m in _occurrences(data, s.encode(), offsets)]
    inner = np.searchsorted(at, np.array(marks, np.int64).reshape(-1, 2))

    n, kind = len(code), classes[code]
    edge = np.zeros(n + 1, bool)
    edge[edges], edge[n] = True, True
    edge[inner] = True
    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # the last character before a word: a space goes with the word, other white space stands alone
    last = np.flatnonzero((kind[:-1] == 3) & (kind[1:] != 3) & ~edge[1:n]) if n else np.zeros(0, np.int64)
    start[last] = True
    joined = last[code[last] == 0x20] + 1
    start[joined] = False
    # a lone apostrophe takes the suffix after it
    lone = np.flatnonzero((code == 0x27) & start[:n] & start[1:])
    lone = lone[(lone + 1 < n) & ~edge[lone + 1]]
    lone = lone[kind[np.minimum(lone + 1, n - 1)] == 1]
    for i in lone:
        end = i + 1
        while end < min(n, i + 3) and kind[end] == 1 and (end == i + 1 or not edge[end]):
            end += 1
        letters = "".join(map(chr, code[i + 1:end]))
        suffix = next((s for s in _SUFFIXES if letters.startswith(s)), None)
        if suffix:
            start[i + 1], start[i + 1 + len(suffix)] = False, True
    for a, b in inner:
        start[a:b], start[a] = False, True
    start = np.flatnonzero(start[:n])
    starts = at[start]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return W.Words(starts, ends, W.span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def _occurrences(data: np.ndarray, mark: bytes, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where ``mark`` stands within one text."""
    text, i = data.tobytes(), 0
    while (i := text.find(mark, i)) >= 0:
        if np.searchsorted(offsets, i, "right") == np.searchsorted(offsets, i + len(mark), "left"):
            yield i, i + len(mark)
            i += len(mark)
        else:
            i += 1


class Splitter(NamedTuple):
    path: str
    classes: bytes  # of all characters, packed: every step that splits texts takes them along
    special: tuple[str, ...]

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Splitter:
        """Read the vocabulary file in a task: the driver needs little of it, and would keep it all."""
        found = spark.range(0, 1, 1, 1).mapInArrow(partial(_describe, path=path), "classes binary, special array<string>").first()
        return cls(path, bytes(found["classes"]), tuple(found["special"]))

    def __call__(self, texts: W.Texts) -> W.Words:
        return split_pieces(texts, np.frombuffer(zlib.decompress(self.classes), np.uint8), self.special)


def _describe(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Packed character classes and special strings of a vocabulary, in one row."""
    for _ in batches:
        yield pa.record_batch({"classes": pa.array([zlib.compress(T.character_classes(path))], pa.binary()),
                               "special": pa.array([list(T.load(path).special)], pa.list_(pa.string()))})


class Frequent:
    """Ids of frequent words: those of word i are ids[first[i]:first[i] + length[i]].

    Words are given from the rarest to the most frequent.  ``slots`` finds a
    word by its hash, in one of two places.  The few words that find both taken
    are left out, rarest first.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray, length: np.ndarray, ids: np.ndarray):
        self.word, self.ids = np.append(hashes, np.uint64(0)), ids
        self.first, self.length = np.append(first, np.int32(0)), np.append(length, np.int32(0))

    @cached_property
    def slots(self) -> np.ndarray:
        """The number of the word in each place, -1 where none is; made where words are looked up, so that it never travels."""
        hashes = self.word[:-1]
        slots = np.full(2 * len(hashes) + 1, -1, np.int32)
        one, other = self._places(hashes, len(slots))
        slots[other] = np.arange(len(hashes))
        slots[one] = np.arange(len(hashes))
        lost = np.flatnonzero((self.word[slots[one]] != hashes) & (self.word[slots[other]] != hashes))
        free = slots[other[lost]] < 0
        slots[other[lost][free]] = lost[free]
        return slots

    @staticmethod
    def _places(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        size = np.uint64(n)
        return (hashes % size).astype(np.int64), ((hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % size).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 if it isn't here."""
        one, other = self._places(hashes, len(self.slots))
        found = self.slots[one]
        missed = np.flatnonzero(self.word[found] != hashes)
        found[missed] = self.slots[other[missed]]
        found[self.word[found] != hashes] = -1
        return found


class Counts(NamedTuple):
    """Distinct words with their hashes and numbers."""

    words: pa.Array
    hashes: np.ndarray
    numbers: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.words.nbytes + self.hashes.nbytes + self.numbers.nbytes


def _added(parts: list[Counts]) -> Counts:
    """The counts of all parts, each word once."""
    hashes, at, part = np.unique(np.concatenate([p.hashes for p in parts]), return_index=True, return_inverse=True)
    numbers = np.zeros(len(hashes), np.int64)
    np.add.at(numbers, part, np.concatenate([p.numbers for p in parts]))
    return Counts(pa.concat_arrays([p.words for p in parts]).take(pa.array(at)), hashes, numbers)


def _spans(texts: W.Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pieces of texts as strings."""
    length = ends - starts
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    data = _gather(texts.data, starts, length)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _distinct_words(batches: Iterator[pa.RecordBatch], split: Splitter) -> Iterator[pa.RecordBatch]:
    """The distinct words of a task's texts with their counts."""
    def rows(counts: Counts) -> pa.RecordBatch:
        # in alphabetical order they take less room in the shuffle
        order = pc.sort_indices(counts.words)
        return pa.record_batch({"word": counts.words.take(order).cast(pa.string()), "count": pa.array(counts.numbers).take(order)})

    gathered: list[Counts] = []
    for batch in W.blocks(batches):
        texts = W.text_bytes(batch.column("text"))
        words = split(texts)
        hashes, at, numbers = np.unique(words.hashes, return_index=True, return_counts=True)
        gathered.append(Counts(_spans(texts, words.starts[at], words.ends[at]), hashes, numbers))
        if sum(c.nbytes for c in gathered) > GATHERED:
            gathered = [_added(gathered)]
            if gathered[0].nbytes > GATHERED // 2:
                yield rows(gathered.pop())
    if gathered:
        yield rows(_added(gathered))


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = T.load(path)
    for batch in batches:
        texts = W.text_bytes(batch.column("word"))
        hashes = W.span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:])
        ids = [np.array(tokenizer.encode(w), np.uint32).tobytes() for w in batch.column("word").to_pylist()]
        yield pa.record_batch({"word": batch.column("word"), "count": batch.column("count"),
                               "hash": pa.array(hashes.astype(np.int64)), "ids": pa.array(ids, pa.binary())})


def encode_words(documents: DataFrame, split: Splitter) -> DataFrame:
    """Each word that all texts together repeat (word, count, hash), encoded once (ids: little-endian, 32 bits each)."""
    words = documents.select("text").mapInArrow(partial(_distinct_words, split=split), "word string, count long")
    # in alphabetical order they take less room in the table
    return stored(words.groupBy("word").agg(F.sum("count").alias("count")).where("count > 1").sortWithinPartitions("word")
                  .mapInArrow(partial(_encode, path=split.path), "word string, count long, hash long, ids binary"), "bpe-words")


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each batch in one row, with a whole column in each value."""
    for batch in batches:
        ids = W.text_bytes(batch.column("ids"))
        columns = {"hash": batch.column("hash").to_numpy(), "count": batch.column("count").to_numpy(),
                   "length": (np.diff(ids.offsets) // 4).astype(np.int32), "ids": ids.data}
        yield pa.record_batch({name: pa.array([values.tobytes()], pa.binary()) for name, values in columns.items()})


def split_by_frequency(words: DataFrame) -> tuple[Frequent, DataFrame]:
    """The table of words seen at least 2**b times, for the smallest b that leaves at most FREQUENT, and the other words.

    The driver fetches the table's words one partition at a time: all at once,
    they would take several times their size there.
    """
    by_size = words.where("length(word) <= 64").groupBy(F.floor(F.log2("count")).alias("b")).agg(
        F.count(F.lit(1)).alias("n")).orderBy(F.desc("b")).collect()  # 64 rows at most
    total, least = 0, 64
    for row in by_size:
        total += row["n"]
        if total > FREQUENT:
            break
        least = row["b"]
    often = (F.length("word") <= 64) & (F.col("count") >= 2 ** min(least, 62))
    found = words.where(often).select("hash", "ids", "count").mapInArrow(_columns, "hash binary, count binary, length binary, ids binary")
    columns = [bytearray() for _ in found.columns]
    for row in found.toLocalIterator():
        for column, values in zip(columns, row, strict=True):
            column += values
    hashes, counts, length, ids = map(np.frombuffer, columns, (np.uint64, np.int64, np.int32, np.uint32))
    order, first = np.argsort(counts), np.cumsum(length, dtype=np.int32) - length
    return Frequent(hashes[order], first[order], length[order], ids), words.where(~often)


def _rare_words(batches: Iterator[pa.RecordBatch], split: Splitter, frequent: Broadcast[Frequent], repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Repeated words that are not in the frequent table, with their positions; once for copies of a text."""
    table = frequent.value
    for batch in W.blocks(batches):
        batch = batch.take(pa.array(np.unique(batch.column("key").to_numpy(), return_index=True)[1]))
        texts = W.text_bytes(batch.column("text"))
        words = split(texts)
        at = np.flatnonzero((table.find(words.hashes) < 0) & present(repeated, words.hashes.astype(np.int64)))
        text = np.searchsorted(words.first, at, "right") - 1
        data = texts.data.tobytes()
        yield pa.record_batch({
            "key": batch.column("key").take(pa.array(text)), "check": batch.column("check").take(pa.array(text)),
            "position": pa.array(at - words.first[text], pa.int64()),
            "word": pa.array([data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)],
                             pa.string())})


def _gather(flat: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """flat[first[i]:first[i] + length[i]] for all i, one after another."""
    ends = np.cumsum(length, dtype=np.int64)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - length), length)]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the way to another task; of prose, bz2 leaves less than zstd does."""
    for batch in batches:
        packed = pa.array([bz2.compress(t.encode()) for t in batch.column("text").to_pylist()], pa.binary())
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "key", "check")), packed], ["doc_id", "key", "check", "text"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with their texts as they were, a few at a time."""
    for batch in W.blocks(batches, size=W.BLOCK_BYTES // 4):
        texts = pa.array([bz2.decompress(t) for t in batch.column("text").to_pylist()], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("rare"), texts], ["doc_id", "rare", "text"])


def _assemble(batches: Iterator[pa.RecordBatch], split: Splitter, frequent: Broadcast[Frequent], then: Step | None) -> Iterator[pa.RecordBatch]:
    """The ids of every text: frequent words from the table, repeated ones by their position, the others encoded here."""
    encoded = _encoded(batches, split, frequent.value)
    return then(encoded) if then else encoded


def _encoded(batches: Iterator[pa.RecordBatch], split: Splitter, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    encode = T.load(split.path).encode
    for batch in W.blocks(_unpacked(batches)):
        texts = W.text_bytes(batch.column("text"))
        words, data = split(texts), texts.data.tobytes()
        number = frequent.find(words.hashes)
        first, length, flat = frequent.first[number].astype(np.int64), frequent.length[number].astype(np.int64), [frequent.ids]
        unknown, rare = number < 0, batch.column("rare")
        if len(found := rare.flatten()):
            per_text = pc.fill_null(pc.list_value_length(rare), 0).to_numpy(zero_copy_only=False)
            at = np.repeat(words.first[:-1], per_text) + found.field("position").to_numpy()
            ids = W.text_bytes(found.field("ids"))
            flat.append(np.frombuffer(ids.data.tobytes(), np.uint32))
            first[at], length[at], unknown[at] = len(frequent.ids) + ids.offsets[:-1] // 4, np.diff(ids.offsets) // 4, False
        at = np.flatnonzero(unknown)
        own = [encode(data[a:b].decode()) for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        length[at] = [len(i) for i in own]
        first[at] = sum(map(len, flat)) + np.cumsum(length[at]) - length[at]
        flat.append(np.array([i for ids in own for i in ids], np.uint32))
        ids = _gather(np.concatenate(flat), first, length)
        ends = np.concatenate([[0], np.cumsum(length)])[words.first] * 4
        data = ids.astype("<u4").tobytes()
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "ids": pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})


def encode_texts(documents: DataFrame, path: str, then: Step | None = None, schema: str = "doc_id long, ids binary") -> DataFrame:
    """The token ids of every row of ``documents`` (doc_id, text), as the vocabulary file ``path`` has them.

    Returns doc_id and ids (little-endian, 32 bits each), or what ``then``
    makes of batches of them, with ``schema``, in the same tasks.  Special
    strings in a text become their own id; nothing is added, cut or padded.
    A null or empty text has no ids; repeated rows are encoded alike; other
    columns are ignored.
    """
    split = Splitter.of(documents.sparkSession, path)
    # equal texts share a key; with their length beside the hash, no others do
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"), F.octet_length(text).cast("long").alias("check"))
    words = encode_words(documents, split)
    table, others = split_by_frequency(words)
    frequent = documents.sparkSession.sparkContext.broadcast(table)  # once for both steps that need it
    del table
    rare = documents.select("key", "check", "text").mapInArrow(
        partial(_rare_words, split=split, frequent=frequent, repeated=presence_filter(others, "hash", REPEATED_CELLS)), "key long, check long, position long, word string")
    # copies in other tasks bring the same positions, which a set takes once
    ids = rare.join(others.select("word", "ids"), "word").groupBy("key", "check").agg(F.collect_set(F.struct("position", "ids")).alias("rare"))
    packed = documents.mapInArrow(_packed, "doc_id long, key long, check long, text binary")
    return packed.join(ids.hint("shuffle_hash"), ["key", "check"], "left").mapInArrow(
        partial(_assemble, split=split, frequent=frequent, then=then), schema)


class Pieces(NamedTuple):
    """The bytes of each id: data[first[i]:first[i] + length[i]]."""

    data: np.ndarray
    first: np.ndarray
    length: np.ndarray


def id_to_piece(path: str) -> Pieces:
    """The pieces of a vocabulary by id."""
    pieces = T.load(path).pieces
    length = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)], np.int64)
    return Pieces(np.frombuffer(b"".join(pieces.get(i, b"") for i in range(len(length))), np.uint8), np.cumsum(length) - length, length)


def decode_ids(ids: bytes, pieces: Pieces) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    at = np.frombuffer(ids, "<u4")
    return _gather(pieces.data, pieces.first[at], pieces.length[at]).tobytes().decode("utf-8", "replace")


def _summarize(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids").to_pylist()
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
            "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(decode_ids(i, pieces).encode()).hexdigest() for i in ids]})


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """Number and digest of each text's ids, and the digest of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256 for every row, as
    :func:`encode_texts` treats it.
    """
    return encode_texts(documents, path, partial(_summarize, pieces=id_to_piece(path)),
                        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
