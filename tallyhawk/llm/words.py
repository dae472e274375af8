"""Words of whole texts as 64-bit hashes, computed over Arrow buffers without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; a longer text is hashed in one piece.
BLOCK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ALL = np.arange(256)
_UPPER = (_ALL >= 0x41) & (_ALL <= 0x5A)
LOWER = np.where(_UPPER, _ALL + 32, _ALL).astype(np.uint8)

#: Word bytes when only ASCII white space separates words.
BETWEEN_SPACES = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Word bytes when words are ASCII digits, ASCII letters and everything beyond ASCII.
LETTERS_AND_DIGITS = (
    ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | _UPPER | (_ALL >= 0x80)
)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can order or bucket the values."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return of(_BASE), of(_INVERSE)


@dataclass
class Words:
    """Words of consecutive texts: text i has words first[i] to first[i + 1]; start and end are byte places in data."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    text_start: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of size words, by the place of its first word, and which runs lie within one text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        total = np.full(count, size, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + self.hashes[k : k + count]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return mix(total), text[:count] == text[size - 1 :]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about block_bytes, with the place of their first text; nulls become empty texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield begin, texts.slice(begin, stop - begin)
        begin = stop


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of texts (large_string without nulls), with A-Z in lower case."""
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    raw = np.frombuffer(body, np.uint8)[places[0] : places[-1]] if body is not None else np.zeros(0, np.uint8)
    places = places - places[0]
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    begins[places] |= inside[places + 1]
    ends[places] |= inside[places]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    forward, backward = _powers(1 << max(20, int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * backward[start] + (end - start).astype(np.uint64))
    return Words(data, np.searchsorted(start, places), start, end, hashes, places)


def text_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word runs of each text, ascending, and the place of each text's first one.

    A text with fewer words than size has its whole word sequence as its one run; one without words has none.
    """
    runs, whole = words.windows(size)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    owner, values = text[: len(runs)][whole], runs[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = counts[short].astype(np.uint64)
        for k in range(size - 1):
            there = counts[short] > k
            place = np.minimum(words.first[short] + k, len(words.hashes) - 1)
            total = np.where(there, total * np.uint64(_BASE) + words.hashes[place], total)
        owner, values = np.concatenate([owner, short]), np.concatenate([values, mix(total)])
        order = np.argsort(owner, kind="stable")
        owner, values = owner[order], values[order]
    first = np.searchsorted(owner, np.arange(len(counts) + 1))
    for begin, stop in zip(first[:-1], first[1:], strict=True):
        values[begin:stop].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]
