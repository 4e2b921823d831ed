"""Words, word hashes and shingles of many texts at once.

A word is a run of bytes other than the six ASCII white-space characters, so
words of UTF-8 text never need decoding.  Texts arrive as Arrow arrays and are
handled in blocks of about a quarter megabyte; memory follows the block or, if one
text is longer than that, the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelearn.llm.memory import kept

SPACES = b" \t\n\x0b\x0c\r"
BLOCK = 1 << 18
U64 = np.uint64

_INSIDE = np.ones(256, bool)
_INSIDE[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# ASCII letters in lower case, bytes of other letters as they are, all else a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def multipliers(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit multipliers, the same for every run and machine."""
    return mix(np.arange(1, count + 1, dtype=U64) + U64(seed << 32)) | U64(1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from the power 0 on."""
    factors = np.empty((2, size + 1), U64)
    factors[:, 0], factors[0, 1:], factors[1, 1:] = 1, _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(factors, axis=1))


def blocks(
    texts: pa.Array | pa.ChunkedArray, size: int = BLOCK, rows: int | None = None
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into (rows, bytes, offsets of each row's text); null counts as empty.

    A block has about ``size`` bytes and at most ``rows`` texts.
    """
    kept("powers", lambda: _powers(BLOCK))
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, where, what = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(what, np.uint8) if what else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        end = min(end, begin + rows) if rows else end
        yield slice(begin, end), data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]
        begin = end


def letters_only(data: np.ndarray) -> np.ndarray:
    """The text in lower case with marks and digits turned into spaces."""
    return _LETTERS[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more at the end)."""
    inside = _INSIDE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` treats A-Z as a-z."""
    powers, inverse = kept("powers", lambda: _powers(BLOCK))
    out, at = np.zeros(len(start), U64), 0
    while at < len(start):  # as many words at a time as a block holds
        upto = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, "right")))
        first = start[at]
        part = data[first : end[upto - 1]]
        if len(part) > BLOCK:  # one very long word
            powers, inverse = _powers(len(part))
        total = np.zeros(len(part) + 1, U64)
        np.cumsum(((_LOWER[part] if lower else part).astype(U64) + U64(1)) * powers[: len(part)], out=total[1:])
        begin = start[at:upto] - first
        out[at:upto] = mix((total[end[at:upto] - first] - total[begin]) * inverse[begin])
        at = upto
    return out


def run_hashes(values: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` values that begins at ``first``, at the cost of one pass."""
    powers, inverse = kept("powers", lambda: _powers(BLOCK)) if len(values) <= BLOCK else _powers(len(values))
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mix((total[first + length] - total[first]) * inverse[first])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and the index of each text's first one.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    size, factors = np.diff(first), multipliers(width, 7)
    total = len(hashes)
    value = np.zeros(total, U64)
    for j in range(width):
        value[: max(0, total - width + 1)] += hashes[j : max(0, total - width + 1) + j] * factors[j]
    keep = np.arange(total) <= np.repeat(first[1:] - width, size)
    for d in np.flatnonzero((size > 0) & (size < width)):
        n = int(size[d])
        value[first[d]] = (hashes[first[d] : first[d + 1]] * factors[:n]).sum() + U64(n)
        keep[first[d]] = True
    counts = np.where(size >= width, size - width + 1, np.minimum(size, 1))
    return mix(value[keep]), np.concatenate(([0], np.cumsum(counts)))
