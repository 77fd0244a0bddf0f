"""Find credentials in texts: keyword automaton first, patterns only at its hits, checksums last.

One pass of an Aho-Corasick automaton over a text gives the places of all keywords.
A pattern is then matched anchored at such a place, so no pattern ever scans a text.
Runs of hex digits have no keyword: every eighth character is probed, and only four
hex digits in a row among the probes (which every run of 32 has) call the pattern.
Tokens that carry a checksum count only when it is right.

Kinds, in the order in which spans with the same start are listed:

``assign``  a secret-like name, ``:`` or ``=``, and a value of 8 or more characters
``access``  ``AKIA`` and capitals or digits, 16 or more characters
``hex``     32 or more lower-case hex digits
``forge``   a code host's token: prefix, 30 characters, their CRC-32 in base 62
``package`` a package registry's token, built the same way

Null and empty texts have no spans.  Spans are code points, end exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "forge", "package")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "forge": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "package": ("npm_",),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
PROBE = 8
IS_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def base62_crc(text: str) -> str:
    """CRC-32 of ``text`` as six base-62 digits."""
    n, digits = zlib.crc32(text.encode()), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        digits = BASE62[d] + digits
    return digits


def _match(kind: str, text: str, at: int) -> tuple[int, bool] | None:
    """End of the kind's pattern at ``at`` and whether the match counts; None without a match."""
    if kind == "assign":
        m = ASSIGN.match(text, at)
        return m and (m.end(), len(m[2]) >= 8)
    if kind == "access":
        m = ACCESS.match(text, at)
        return m and (m.end(), len(m[0]) >= 16)
    m = CHECKED.match(text, at)
    return m and (m.end(), base62_crc(m[1]) == m[2])


def _hex_spans(text: str) -> list[tuple[int, int]]:
    is_hex = IS_HEX[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    probes = is_hex[::PROBE]
    if len(probes) < 4:
        return []
    spans, end = [], 0
    for i in np.flatnonzero(probes[:-3] & probes[1:-2] & probes[2:-1] & probes[3:]) * PROBE:
        if i < end or not is_hex[i : i + 3 * PROBE].all():
            continue
        start = int(i)
        while start > end and is_hex[start - 1]:
            start -= 1
        end = HEX.match(text, start).end()
        if end - start >= 32:
            spans.append((start, end))
    return spans


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and then kind."""
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals outside ASCII have a longer lower case
        lower = text.translate(ASCII_LOWER)
    spans, ends = [("hex", *span) for span in _hex_spans(text)], dict.fromkeys(KEYWORDS, 0)
    for last, (kind, size) in _automaton().iter(lower):
        start = last + 1 - size
        if start >= ends[kind] and (m := _match(kind, text, start)):
            ends[kind] = m[0]
            if m[1]:
                spans.append((kind, start, m[0]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: str | Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end)."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(kind))

    return spans(text)


def redact_secrets(text: str | Column, mark: str = "[secret]") -> Column:
    """The text with every secret (overlapping ones together) replaced by ``mark``; null stays null."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([_redact(t.as_py(), mark) for t in texts], pa.string())

    return redacted(text)


def _redact(text: str | None, mark: str) -> str | None:
    parts, end = [], 0
    for _, start, stop in secret_spans(text):
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]]) if parts else text
