"""Packing keeps every id, fills sequences without gaps and needs few of them; the texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np

from dugout.llm import packing as P
from dugout.llm import tokenizers as T
from dugout.llm import word_bpe


def check(rows, size):
    """Sequences of (offset, length) that lie side by side; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= size
    return len(sequences)


def test_words_are_encoded_as_by_the_library():
    path, rng = T.vocabulary("word_bpe_49k.json"), random.Random(5)
    fast, exact = word_bpe.load(path), T.JsonTokenizer(path)
    signs = "aeiou tnsr'd'll  \n\t.,!?1²_|<>" + "ÀÉñßİſΣςж日本🙂́  \x1c\x85"
    texts = ["", " ", "Don't <|endoftext|>stop<|startoftext|>", "we'LL see 'S 12 34", "x" * 3000]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    assert [fast.encode(t) for t in texts] == [exact.encode(t) for t in texts]


def test_documents_survive(spark, frame):
    path, rng = T.vocabulary("word_bpe_49k.json"), random.Random(1)
    texts = [None, "", "one two three", "one two three"] + [" ".join(rng.choices(["ball", "bat", "glove"], k=rng.randrange(150))) for _ in range(60)]
    rows = P.pack_documents(frame(list(enumerate(texts)), "doc_id long, text string"), path, size=50, end=7).collect()
    check(rows, 50)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*T.JsonTokenizer(path).encode(text or ""), 7]
        assert [(r.piece, r.start) for r in pieces] == [(k, 50 * k) for k in range(len(pieces))]
    assert P.pack_documents(frame([], "doc_id long, text string"), path).count() == 0


def test_few_sequences(spark):
    rng = random.Random(2)
    for lengths in ([rng.randrange(1, 100) for _ in range(3000)], [99] * 5 + [51] * 9 + [3] * 90):
        pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
        placed = P.best_fit(pieces, 100).collect()
        assert sorted((r.id, r.length) for r in placed) == list(enumerate(lengths))
        filled = defaultdict(int)
        for r in placed:
            filled[r.sequence_id] += r.length
        # first fit over the sorted lengths
        room = []
        for n in sorted(lengths, reverse=True):
            i = next((i for i, free in enumerate(room) if free >= n), None)
            if i is None:
                room.append(100 - n)
            else:
                room[i] -= n
        assert max(filled.values()) <= 100 and len(filled) <= 1.01 * len(room) + 1


def test_places_of_earlier_tasks_are_taken_from_the_last():
    assert P.link_parts([(0, 1, 3), (1, 2, 1), (2, 3, 0)]) == [(1, 0, 2, 0, 0), (2, 0, 1, 1, 0), (2, 1, 2, 0, 2)]
