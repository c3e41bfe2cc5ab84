"""Word hashes don't depend on where a word stands; the texts are made up for the tests."""

import numpy as np

from dugout.llm import words as W


def test_hashes_beyond_a_usual_block():
    text = np.frombuffer(b"ball bat " * (W.BLOCK_BYTES // 4), np.uint8)
    words = W.split_words(W.Texts(text, np.array([0, len(text)])), W.WHITE_SPACE)
    few = W.split_words(W.Texts(text[:9], np.array([0, 9])), W.WHITE_SPACE)
    assert len(few.hashes) == 2 and (words.hashes.reshape(-1, 2) == few.hashes).all()
