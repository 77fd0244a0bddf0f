"""Document fingerprints that stay close when a text is edited in part.

Every window of four bytes gives three byte triplets, each hashed to one of 256
buckets.  A digest holds, for each bucket, the quartile of its count among all
buckets (two bits), and the text's length on a logarithmic scale.  Digests are
compared by the sum of quartile steps, plus the steps between lengths; the sum has a
fixed upper bound, so likeness runs from 0 to 1 and equal texts have likeness 1.

Null counts as the empty text.  Texts of fewer than four bytes have empty buckets and
are told apart by length alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
MAX_LENGTH_STEPS = 64  # length steps counted at most, a twelfth of the score's bound
MIXERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def digest(text: str | None) -> str:
    """Hex digest: one byte of length, then two bits for each bucket."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    length = min(255, round(8 * math.log2(1 + len(data))))
    codes = np.zeros(BUCKETS, np.uint8)
    if len(data) >= 4:
        a, b, c, d = data[:-3], data[1:-2], data[2:-1], data[3:]
        ab = a | b << np.uint32(8)
        triplets = (ab | c << np.uint32(16), ab | d << np.uint32(16), a | c << np.uint32(8) | d << np.uint32(16))
        counts = sum(
            np.bincount(((t + np.uint32(1)) * m) >> np.uint32(24), minlength=BUCKETS) for t, m in zip(triplets, MIXERS)
        )
        quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8)
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return f"{length:02x}" + packed.astype(np.uint8).tobytes().hex()


def _steps(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), 1 + BUCKETS // 4)
    codes = np.stack([raw[:, 1:] >> s & 3 for s in (0, 2, 4, 6)], axis=2)
    return raw[:, 0].astype(np.int16), codes.reshape(len(digests), BUCKETS).astype(np.int8)


def likenesses(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of each pair of digests, from 0 to 1."""
    (len_a, a), (len_b, b) = _steps(left), _steps(right)
    apart = np.abs(a - b).sum(axis=1, dtype=np.int64) + np.minimum(np.abs(len_a - len_b), MAX_LENGTH_STEPS)
    return 1 - apart / (3 * BUCKETS + MAX_LENGTH_STEPS)


def fingerprint(text: str | Column) -> Column:
    """The digest of a text column."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([digest(t.as_py()) for t in texts], pa.string())

    return digests(text)


def likeness(left: str | Column, right: str | Column) -> Column:
    """Likeness of two digest columns; null if either is null."""

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = a.to_pylist(), b.to_pylist()
        both = [i for i, pair in enumerate(zip(a, b)) if None not in pair]
        out = np.full(len(a), np.nan)
        if both:
            out[both] = likenesses([a[i] for i in both], [b[i] for i in both])
        return pa.array(out, pa.float64(), mask=np.isnan(out))

    return alike(left, right)
