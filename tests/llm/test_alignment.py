"""Alignment of two tokenizers against a plain walk over their tokens; the texts are made up for the tests."""

import hashlib
from collections import Counter

import pytest

from dugout.llm import alignment as A
from dugout.llm import tokenizers as T

TEXTS = ["The pitcher threw a curveball, then a slider.", "The pitcher threw a curveball, then a slider.", None, "", "  two  spaces\n\nand lines\t",
         "Ünïcödé ¿qué? 日本語 🙂🙂", "a" * 3000, "</s> <unk> <|endoftext|> <0x41>", "x▁y", "The pitcher", "1234567890 " * 50, "the the the"]


def walk(text, paths):
    """Groups of a text as pairs of id lists, None if a tokenizer changes it."""
    tokens = [[(i, T.load(p).pieces[i]) for i in T.load(p).encode_plain(t)] for p, t in zip(paths, (f" {text}", text), strict=True)] if text else []
    if not tokens or any(b"".join(piece for _, piece in side) != f" {text}".encode() for side in tokens):
        return None
    groups, sides, at = [([], [])], [iter(side) for side in tokens], [0, 0]
    while True:
        behind = 0 if at[0] <= at[1] else 1
        token = next(sides[behind], None)
        if token is None:
            return groups[:-1]
        groups[-1][behind].append(token[0])
        at[behind] += len(token[1])
        if at[0] == at[1]:
            groups.append(([], []))


@pytest.mark.parametrize("frequent", [A.FREQUENT, 40, 0])
def test_alignment(spark, frame, monkeypatch, frequent):
    monkeypatch.setattr(A, "FREQUENT", frequent)
    paths = T.vocabulary("byte_bpe_50k.json"), T.vocabulary("piece_bpe_32k.model")
    got = {r.doc_id: tuple(r)[1:] for r in A.align_tokenizers(frame(list(enumerate(TEXTS)), "doc_id long, text string"), *paths).collect()}
    groups = [walk(t, paths) for t in TEXTS]
    links = [[(a, b) for left, right in g or () for a in left for b in right] for g in groups]
    counts = Counter(pair for some in links for pair in set(some))
    best = {a: max(n for (b, _), n in counts.items() if b == a) for a, _ in counts}
    for i, (g, some) in enumerate(zip(groups, links, strict=True)):
        if g is None:
            assert got[i] == (0, 0, 0, 0, 0, 0, "")
            continue
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert got[i] == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(some), sum(counts[p] == best[p[0]] for p in some),
                          sum(counts[p] for p in some), hashlib.sha256(written.encode()).hexdigest())
    assert groups[8] is None and groups[7] is not None


def test_no_rows(spark, frame):
    paths = T.vocabulary("byte_bpe_50k.json"), T.vocabulary("piece_bpe_32k.model")
    assert A.align_tokenizers(frame([], "doc_id long, text string"), *paths).count() == 0
