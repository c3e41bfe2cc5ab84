"""Fast encoding by vocabularies whose pieces mark the end of a word.

Such a vocabulary (``.json``) lower-cases a text, drops its white space and
encodes word by word.  Its merges are run by a faster library, with a space in
place of the mark at the end of a word.
"""

from __future__ import annotations

import json
import re
from functools import cache, lru_cache

from dugout.llm.tokenizers import JsonTokenizer, byte_of_character

_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
#: Latin text, for which lower-casing, normal form and letter classes are the same everywhere.
_PLAIN = re.compile("[\\x21-\\x7e\\xa1-\\xb1\\xb4-\\xb8\\xba\\xbb\\xbf-\\u024f \\t\\n\\r]*")
_GAP = re.compile("[ \\t\\n\\r]+")


class WordTokenizer:
    """Ids of whole texts, as the tokenizers library gives them; nothing is added, special strings become their id."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        mark = described["model"].get("end_of_word_suffix")
        if not mark:
            raise ValueError(f"{path} has no mark for the end of a word")
        self._special = tuple(t["content"] for t in described["added_tokens"])
        byte = byte_of_character()
        merges = {}
        for piece, i in described["model"]["vocab"].items():
            if piece not in self._special:
                ends = piece.endswith(mark)
                merges[bytes(byte[c] for c in (piece[:-len(mark)] if ends else piece)) + b" " * ends] = i
        self._fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=merges, special_tokens={})
        # a text has many words but few of the kind that is looked up here
        self._exact = lru_cache(1 << 14)(JsonTokenizer(path).encode)

    def _known(self, text: str) -> bool:
        return bool(_PLAIN.fullmatch(text)) and not any(s in text for s in self._special)

    def _latin(self, text: str) -> list[int]:
        words = _WORD.findall(text.lower())
        return self._fast.encode_ordinary(" ".join(words) + " ") if words else []

    def encode(self, text: str) -> list[int]:
        if self._known(text):
            return self._latin(text)
        ids, run = [], []
        for part in _GAP.split(text):
            if self._known(part):
                run.append(part)
            else:
                ids += self._latin(" ".join(run))
                ids += self._exact(part)
                run = []
        return ids + self._latin(" ".join(run))


@cache
def load(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, read once a process."""
    return WordTokenizer(path)
