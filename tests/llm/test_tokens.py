"""Counts, ids and decoded texts agree with the tokenizers library; texts are made up for the tests."""

import hashlib
import os
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from dugout.llm import bpe, token_counts
from dugout.llm import tokenizers as T
from dugout.llm import words as W

TEXTS = ["Hello world, it's   fine\n\n", None, "", "<|endoftext|>a<|endoftext|>", " ", "né ñ 中文 ١٢ 　x", "a" * 30_000, "Hello world, it's   fine\n\n",
         "<|endof", "text|>"]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def path():
    return T.vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_splitter_agrees_with_the_library(path, library):
    random.seed(4)
    parts = [*"aéZß1٣ \n\t 　'’.,!-%​😀中한ñİſ", "'s", "'ll", "'ve", "  ", "\n\n", " '", "'S", "\x1c", "\x85"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(5000)]
    data = W.text_bytes(pa.array(texts))
    words, raw = bpe.split_pieces(data, T.character_classes(path)), data.data.tobytes()
    for i, text in enumerate(texts):
        some = slice(words.first[i], words.first[i + 1])
        got = [raw[a:b].decode() for a, b in zip(words.starts[some], words.ends[some], strict=True)]
        assert got == [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]


@pytest.mark.parametrize("frequent", [1 << 19, 2, 0])
def test_round_trip(frame, path, library, monkeypatch, frequent):
    monkeypatch.setattr(bpe, "FREQUENT", frequent)
    rows = list(enumerate(TEXTS)) + [(None, "x")]
    got = bpe.round_trip(frame(rows, SCHEMA), path).collect()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_counts_and_cache(frame, path, library, scratch_dir, spark, monkeypatch):
    cache = os.path.join(scratch_dir, "counts")
    rows = list(enumerate(TEXTS)) + [(0, TEXTS[0]), (None, "x")]
    want = sorted(((i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 4) for i, t in rows), key=str)
    read = lambda: sorted(map(tuple, token_counts.count_tokens(frame(rows, SCHEMA), path, cache, limit=4).collect()), key=str)
    assert read() == want
    stored = spark.read.parquet(cache).count()
    assert read() == want and spark.read.parquet(cache).count() == stored  # nothing is encoded again


@pytest.mark.parametrize(("name", "tokens"), [("piece_bpe_32k.model", 3), ("word_bpe_49k.json", 2)])
def test_other_vocabularies_count(frame, name, tokens):
    got = token_counts.count_tokens(frame([(1, "hello world")], SCHEMA), T.vocabulary(name)).first()
    assert got.n_tokens == tokens


def test_no_rows(frame, path):
    assert token_counts.count_tokens(frame([], SCHEMA), path).count() == 0
    assert bpe.encode_texts(frame([], SCHEMA), path).count() == 0


def test_texts_travel_small_and_whole():
    random.seed(5)
    # as in prose, the letters before tell much about the next one
    follow = {a + b: random.choices("etaoinshrdlu ", k=4) for a in "etaoinshrdlu " for b in "etaoinshrdlu "}
    texts = ["", "né 中文"]
    for _ in range(20):
        text = "th"
        while len(text) < 4000:
            text += random.choices(follow[text[-2:]], (8, 4, 2, 1))[0]
        texts.append(text)
    rows = pa.record_batch({"doc_id": range(len(texts)), "key": range(len(texts)), "check": range(len(texts)), "text": texts})
    (packed,) = bpe._packed(iter([rows]))
    zstd = zstandard.ZstdCompressor(level=12)
    assert sum(map(len, packed.column("text").to_pylist())) < 0.95 * sum(len(zstd.compress(t.encode())) for t in texts)
    sent = packed.append_column("rare", pa.nulls(len(texts)))
    assert [t.decode() for batch in bpe._unpacked(iter([sent])) for t in batch.column("text").to_pylist()] == texts


def test_frequent_words_travel_in_little_more_than_their_ids(spark):
    rng = np.random.default_rng(3)
    known = {int(h): (int(n), [int(n), 7][:1 + n % 2]) for h, n in zip(rng.integers(-2**63, 2**63, 5000), rng.integers(2, 5000, 5000), strict=True)}
    rows = [(f"w{h}", n, h, np.array(ids, "<u4").tobytes()) for h, (n, ids) in known.items()] + [("x" * 70, 9000, 5, b"1234")]
    table, others = bpe.split_by_frequency(spark.createDataFrame(rows, "word string, count long, hash long, ids binary").repartition(3))
    assert [r.hash for r in others.collect()] == [5]
    assert len(pickle.dumps(table, 5)) < 16 * len(known) + sum(4 * len(ids) for _, ids in known.values()) + 1000
    hashes = np.array([*known, 5])
    found = table.find(hashes.astype(np.uint64))
    assert found[-1] == -1 and np.mean(found >= 0) > 0.8
    for h, i in zip(hashes.tolist(), found.tolist(), strict=True):
        assert i < 0 or table.ids[table.first[i]:table.first[i] + table.length[i]].tolist() == known[h][1]


def test_splitter_travels_small(spark):
    split = bpe.Splitter.of(spark, T.vocabulary("byte_bpe_50k.json"))
    assert len(pickle.dumps(split)) < 100_000
