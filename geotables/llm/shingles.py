"""Sets of word shingles as sorted 64-bit hashes.

A-Z become lower case and words are what stands between ASCII white space.  A text's set
holds its distinct runs of five words; a shorter text is one shingle; a text without words
has the empty set.  Two different shingles share a hash with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
PART_BYTES = 1 << 20  # text hashed at once, unless one text is longer
MULTIPLIER = 0x9E3779B97F4A7C15
_U = np.uint64
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.isin(np.arange(256), (32, 9, 10, 11, 12, 13))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> _U(31)) * _U(0xBF58476D1CE4E5B9)
    return values ^ values >> _U(29)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[_U(1)], np.full(n, _U(base), np.uint64)]))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word: differences of a running polynomial, shifted back to the word's start."""
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    starts, ends = edges[0::2], edges[1::2]
    with np.errstate(over="ignore"):
        total = np.concatenate([[_U(0)], np.cumsum(_CODES[data] * _powers(MULTIPLIER, len(data) - 1))])
        back = _powers(pow(MULTIPLIER, -1, 1 << 64), len(data))[starts]
        return _mixed((total[ends] - total[starts]) * back), starts


def _combined(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = len(words) - size + 1
    out = np.full(n, _U(size), np.uint64)
    for i in range(size):
        out = out * _U(MULTIPLIER) + words[i : i + n]
    return _mixed(out)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    at = 0
    while at < len(texts):
        part, size = [], 0
        while at < len(texts) and (not part or size < PART_BYTES):
            part.append((texts[at] or "").encode("utf-8", "replace"))
            size, at = size + len(part[-1]), at + 1
        data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        hashes, starts = _word_hashes(data)
        runs = _combined(hashes, WORDS) if len(hashes) >= WORDS else hashes[:0]
        first = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in part)]))
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            else:
                yield _combined(hashes[a:b], b - a) if b > a else hashes[:0]
