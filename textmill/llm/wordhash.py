"""Words of many texts at once, as 64-bit hashes computed with array operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd base has an inverse modulo 2^64, so that a word's hash does not
# depend on where the word stands.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits; one-to-one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _powers(count: int) -> list[np.ndarray]:
    """The first powers of the base and of its inverse; kept for the next call."""
    if len(_POWERS[0]) < count:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(count, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def ascii_lowered(belongs) -> np.ndarray:
    """For each byte value: 0 if it stands between words, else the byte with A-Z lower-cased."""
    return np.array([(b + 32 if 65 <= b <= 90 else b) if belongs(b) else 0 for b in range(256)], np.uint8)


def word_hashes(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, and where each text's words begin.

    ``letters`` gives for each byte value what stands for it in a word, or 0
    if it belongs to none. The words of text ``i`` are ``hashes[starts[i]:starts[i + 1]]``; a null text
    has none.
    """
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    offsets -= first
    data = letters[data]
    inside = data > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    # A word never runs from one text into the next.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    powers, inverses = _powers(len(data) + 1)
    sums = np.cumsum(data * powers[:len(data)], dtype=np.uint64)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    hashes = mix((sums[end] - before) * inverses[begin])
    return hashes, np.searchsorted(begin, offsets)
