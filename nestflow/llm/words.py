"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Texts are handled in slices of about a megabyte, so memory follows the slice (or the one
longest text), not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of some texts in order: text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    blob: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def as_bytes(texts: Sequence[str | None]) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def slices(texts: Sequence[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` bytes each; a longer text has a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_set(values: bytes) -> np.ndarray:
    """For each byte value, whether it is one of these."""
    return np.isin(np.arange(256), list(values))


_IS_SPACE = byte_set(WHITE_SPACE)


def split_words(texts: Sequence[bytes], is_space: np.ndarray = _IS_SPACE) -> Words:
    """Words of all texts; ``is_space`` says which byte values part them, line feeds included."""
    blob = b"\n".join(texts)
    data = np.frombuffer(blob, np.uint8)
    space = is_space[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    offsets = np.searchsorted(starts, text_starts)
    if not len(starts):
        return Words(blob, starts, ends, np.zeros(0, np.uint64), offsets)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    hashes = np.add.reduceat(_BYTE_VALUES[data[~space]] * powers[place], first)
    return Words(blob, starts, ends, mix(hashes), offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words, over text borders too."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    joined = hashes[:count].copy()
    for k in range(1, size):
        joined *= _BASE
        joined += hashes[k : k + count]
    return mix(joined)


def windows_within(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie in one text: their hashes, first word and text number."""
    hashes = windows(words.hashes, size)
    text = words.text_index()
    inside = text[: len(hashes)] == text[size - 1 :][: len(hashes)]
    first = np.flatnonzero(inside)
    return hashes[first], first, text[first]
