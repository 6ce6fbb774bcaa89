"""Sets of word n-grams as sorted 64-bit hashes, computed for a whole Arrow
batch of texts at once.

A word is a run of bytes outside space and ``\\t \\n \\v \\f \\r``; only A-Z are
lower-cased.  Equal n-grams have equal hashes; two different n-grams of one
pair of texts share a hash with a chance of about 10**-13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so that memory stays
#: bounded whatever the batch holds (a single longer text is one slice).
SLICE_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = int(_RANDOM.integers(1 << 61, 1 << 62)) | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class _WordHasher:
    """Word hashes by a polynomial over random byte codes; powers are kept."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self._up) < len(data) + 1:
            n = max(len(data) + 1, SLICE_BYTES + (1 << 16))
            self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        edge = np.flatnonzero(np.diff(np.concatenate([[True], _IS_SPACE[data], [True]])))
        start, end = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * self._up[:len(data)])])
        return start, end, mix((total[end] - total[start]) * self._down[start])


_HASHER = _WordHasher()


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end positions and hashes of the words of a byte array."""
    return _HASHER.words(data)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts in groups of bounded size: ``(first, last, data, starts)``, where
    ``data`` holds the bytes of texts ``first`` to ``last - 1`` with a space in
    front of each, and text i begins at ``starts[i - first]``.  Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else [0]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        gaps = offsets[first:last] - offsets[first]
        yield first, last, np.insert(data[offsets[first]:offsets[last]], gaps, 32), gaps + np.arange(last - first) + 1
        first = last


def _rolled(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring word hashes."""
    runs = words[:max(len(words) - n + 1, 0)]
    for k in range(1, n):
        runs = mix(runs * np.uint64(3) + words[k:k + len(runs)])
    return runs


def shingle_sets(texts: pa.Array, words_each: int = 5) -> list[np.ndarray]:
    """The distinct n-grams of every text, as ascending hashes.

    A text with fewer words than ``words_each`` has its whole word sequence as
    its only n-gram; a null text or one without words has none.
    """
    sets = []
    for first, last, data, text_start in text_slices(texts):
        start, _, words = word_hashes(data)
        bounds = np.append(np.searchsorted(start, text_start), len(start))
        runs = _rolled(words, words_each)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n = hi - lo
            own = np.sort(runs[lo:hi - words_each + 1] if n >= words_each else _rolled(words[lo:hi], n)[:n])
            sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own)
    return sets
