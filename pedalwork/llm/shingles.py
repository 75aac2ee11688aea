"""Sets of word shingles as 64-bit hashes, computed on whole Arrow buffers with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.arange(1, 257, dtype=np.uint64)  # of a byte in a word's hash; A-Z count as a-z
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACE] = 0

_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down


_powers = _Powers()


def _word_hashes(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``data`` and, for each text start in ``firsts``, its first word's number."""
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    heads = firsts[firsts < len(data)]
    begins[heads] = ~space[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(firsts), np.int64)
    up, down = _powers.to(len(data))
    # A text's last word may be followed by white space of the next text, which counts as 0.
    words = np.add.reduceat(_VALUE[data] * up, starts) * down[starts]
    return mix(words), np.searchsorted(starts, firsts)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; of a text with fewer words, one hash.

    Words are runs of anything but blanks, tabs and line breaks; A-Z count as a-z.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES)))
        j = min(j, len(texts))
        part = data[offsets[i] : offsets[j]]
        words, at = _word_hashes(part, offsets[i : j + 1] - offsets[i])
        n = len(words) - size + 1
        runs = np.zeros(max(n, 0), np.uint64)
        for k in range(size if n > 0 else 0):
            runs += words[k : k + n] * _PLACES[k]
        runs = mix(runs)
        at = at.tolist()
        at[-1] = len(words)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
        i = j
