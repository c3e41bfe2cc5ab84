"""Public tokenizers by the path of their vocabulary file."""

from __future__ import annotations

import functools
import json
import os

import numpy as np

#: The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary (``.json``): ids, pieces and special strings."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if (described.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or described.get("normalizer"):
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        self.path = path
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte = byte_of_character()
        self.pieces = {i: bytes(byte[c] for c in piece) for piece, i in described["model"]["vocab"].items()
                       if piece not in self.special}
        # the same merges at several times the speed: in these files, ids are in order of merging
        self._encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, special_tokens=self.special,
                                           mergeable_ranks={piece: i for i, piece in self.pieces.items()})
        self.pieces |= {i: text.encode() for text, i in self.special.items()}

    def encode(self, text: str) -> list[int]:
        """Ids of a text; special strings in it become their own id, none are added."""
        return self._encoding.encode(text, allowed_special="all")

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text in which special strings are text like any other."""
        return self._encoding.encode_ordinary(text)


class SentencePieceTokenizer:
    """A sentencepiece vocabulary (``.model``)."""

    def __init__(self, path: str):
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text, num_threads=1)

    encode_plain = encode

    @property
    def pieces(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        of = self._processor
        return {i: bytes([int(of.id_to_piece(i)[1:-1], 16)]) if of.is_byte(i) else of.id_to_piece(i).replace("\u2581", " ").encode()
                for i in range(of.get_piece_size())}


class JsonTokenizer:
    """Any other vocabulary of the tokenizers library (``.json``)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@functools.cache
def load(path: str) -> ByteLevelTokenizer | SentencePieceTokenizer | JsonTokenizer:
    """The tokenizer of a vocabulary file, read once a process."""
    if path.endswith(".model"):
        return SentencePieceTokenizer(path)
    try:
        return ByteLevelTokenizer(path)
    except ValueError:
        return JsonTokenizer(path)


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def character_classes(path: str) -> np.ndarray:
    """For every code point: 1 letter, 2 number, 3 white space, 0 other, as the tokenizer's splitter has them.

    Unicode versions differ in what they call a letter, so each candidate is
    tried next to a known letter or digit.
    """
    import regex
    from tokenizers import Tokenizer

    split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    classes = np.zeros(0x110000, np.uint8)
    for number, pattern, known in ((1, r"\p{L}", "a"), (2, r"\p{N}", "1")):
        found = "".join(regex.findall(pattern + "+", every))
        for i in range(0, len(found), 20_000):
            part = found[i:i + 20_000]
            starts = {start for _, (start, _) in split("".join(f" {known}{c}" for c in part))}
            for k, c in enumerate(part):
                if 3 * k + 2 not in starts:
                    classes[ord(c)] = number
    for run in regex.findall(r"\s+", every):
        classes[[ord(c) for c in run]] = 3
    return classes
