"""Token ids of whole texts by a ready-made byte-level BPE tokenizer.

A byte-level BPE tokenizer never merges across a single space or line feed between two other
characters, so texts are cut there and each piece is looked up in a cache of pieces met before; only
new ones go through the tokenizer.  The ids are the same as for the text in one go.  A text that holds the
name of an added token, such as an end mark, is encoded in one go, and the name becomes that token.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

CACHE_PIECES = 450_000
CACHED_CHARS = 64

_BREAK = re.compile(r"(?<!\s) (?!\s)")
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_RUNS = ["  ", " \n", "\n ", "\n\n", *_OTHER_SPACE]


def _pieces(text: str) -> list[str]:
    """The text cut before single spaces, which are left out, and before single line feeds, which stay."""
    if any(run in text for run in _RUNS):
        return _BREAK.split(text)
    return text.replace("\n", " \n").split(" ")


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def _byte_letters() -> str:
    """The letter that stands for each of the 256 bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    own = {b: 256 + k for k, b in enumerate(others)}
    return "".join(chr(own.get(b, b)) for b in range(256))


class PieceIds(dict[str, bytes]):
    """Ids of text pieces behind ``lead``, encoded when first asked for.

    When full, the cache starts anew but still takes over what is asked for from the one before, so frequent
    pieces stay.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str) -> None:
        super().__init__()
        self._tokenizer, self._lead, self._before = tokenizer, lead, {}
        self._merge, self._mark = tokenizer.model.tokenize, "\u0120" if lead else ""
        self._letters = _byte_letters()
        # Where the tokenizer parts words from punctuation, a word goes straight to its merges.
        parts = [part.encode() for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" ab,")] if tokenizer.pre_tokenizer else []
        self._words_alone = parts == ["\u0120ab".encode(), b","]
        self._ends = {c: array("I", [tokenizer.token_to_id(c)]).tobytes() for c in ",."} if self._words_alone else {}

    def _word(self, word: str) -> bytes:
        ids = self.get(word) or self._before.get(word)
        if ids is None:
            letters = word if word.isascii() else charmap_decode(word.encode(), "strict", self._letters)[0]
            ids = array("I", [t.id for t in self._merge(self._mark + letters)]).tobytes()
        return ids

    def __missing__(self, piece: str) -> bytes:
        ids = self._before.get(piece)
        if ids is None:
            if self._words_alone and piece.isalpha():
                ids = self._word(piece)
            elif piece[-1:] in self._ends and piece[:-1].isalpha():
                ids = self._word(piece[:-1]) + self._ends[piece[-1]]
            else:
                ids = encode_plain(self._tokenizer, piece if piece[:1] == "\n" else self._lead + piece)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHE_PIECES:
                self._before = self.copy()
                self.clear()
            self[piece] = ids
        return ids


def encode_plain(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, one bytes object for each text."""

    def __init__(self, json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(json)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._first, self._further = PieceIds(self._tokenizer, ""), PieceIds(self._tokenizer, " ")

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(added in text for added in self._added):
            return encode_plain(self._tokenizer, text)
        first, *rest = _pieces(text)
        return self._first[first] + b"".join(map(self._further.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(json: str) -> Encoder:
    """One encoder for each tokenizer and Python process."""
    return Encoder(json)


def encode_all(texts: list[str | None], json: str, end_id: int) -> Iterator[bytes]:
    """Ids of each text and the end id; a null text counts as empty."""
    end = np.array([end_id], "<u4").tobytes()
    own = encoder(json)
    return (own.encode(text) + end for text in texts)
