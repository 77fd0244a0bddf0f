"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

A leaf of the tree holds the rank of the pair that starts at its byte, an inner node the
smaller of its children, and ranks carry their position, so the root names the leftmost
pair of least rank.  A merge changes three leaves (the merged token, its live left
neighbour and the swallowed right one) and the nodes above them: a logarithmic update,
so a piece of a million letters takes seconds.

Pieces of one tree size are merged side by side as rows of one array; a few pieces, or
very long ones, each in a tree of its own.  Texts repeat their words, so each worker
remembers the ids of recent ones, in two generations of fixed size.  A word is what follows
a space up to the next one: the split pattern always starts a piece at a space before a
character that is not white space.  Ids are kept as bytes, four for each, so that a text's
are joined without an object for every token.

Null counts as the empty text, which has no tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from geotables.llm.tokens import SPLIT_PATTERN, load_ranks

WHITE_SPACE_IN_A_ROW = regex.compile(r" \s")
SLOT_BITS = 19
NO_PAIR = np.iinfo(np.int64).max
NO_SHORT_PAIR = np.iinfo(np.int32).max  # in arrays, where pieces are short enough for small numbers
REMEMBERED = 250_000  # words in each of the two generations that a worker keeps
SIDE_BY_SIDE = 1 << 16  # leaves in one array at most
FEW = 16  # fewer pieces than this are not worth an array


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


class BytePairs:
    """Encoder and decoder for a table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.base = max(ranks.values()) + 1
        self.tokens: list[bytes | None] = [None] * self.base
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Every way to cut a token into two tokens is a pair that may merge into it.
        pairs = {
            ranks[token[:i]] * self.base + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        # A hash table with one pair per slot; pairs that find theirs taken stand in a sorted list.
        pair, merged = np.array(sorted(pairs.items()), np.int64).reshape(-1, 2).T
        slot = _slot(pair)
        first = np.unique(slot, return_index=True)[1]
        self.pairs, self.merged = np.full(1 << SLOT_BITS, -1, np.int64), np.zeros(1 << SLOT_BITS, np.int64)
        self.pairs[slot[first]], self.merged[slot[first]] = pair[first], merged[first]
        self.crowd = np.append(np.delete(pair, first), NO_PAIR)
        self.crowd_merged = np.append(np.delete(merged, first), -1)
        self.crowded = np.zeros(1 << SLOT_BITS, bool)
        self.crowded[np.delete(slot, first)] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pair_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair as one number; NO_SHORT_PAIR where the two do not merge."""
        pair = left.astype(np.int64) * self.base + right
        slot = _slot(pair)
        merged = np.where(self.pairs[slot] == pair, self.merged[slot], -1)
        rest = (merged < 0) & self.crowded[slot]
        other = pair[rest]
        i = np.minimum(np.searchsorted(self.crowd, other), len(self.crowd) - 1)
        merged[rest] = np.where(self.crowd[i] == other, self.crowd_merged[i], -1)
        return np.where(merged >= 0, merged * width + at, NO_SHORT_PAIR)

    def merge_alone(self, piece: bytes) -> bytes:
        """Token ids of one non-empty piece of any length."""
        ranks, end = self.ranks, len(piece)
        width = 1 << (end - 1).bit_length()
        after, before = [*range(1, end + 1), end], list(range(-1, end))

        def key(at: int) -> int:
            right = after[at]
            rank = ranks.get(piece[at : after[right]]) if right < end else None
            return NO_PAIR if rank is None else rank * width + at

        tree = [NO_PAIR] * width + [key(at) for at in range(end)] + [NO_PAIR] * (width - end)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NO_PAIR:
            at = tree[1] % width
            swallowed = after[at]
            after[at] = after[swallowed]
            before[after[at]] = at
            changed = [(swallowed, NO_PAIR), (at, key(at))]
            if at:
                changed.append((before[at], key(before[at])))
            for leaf, least in changed:
                node = width + leaf
                while node and tree[node] != least:
                    tree[node] = least
                    other = tree[node ^ 1]
                    least = other if other < least else least
                    node >>= 1
        starts, at = [], 0
        while at < end:
            starts.append(at)
            at = after[at]
        return np.array([ranks[piece[a : after[a]]] for a in starts], np.int32).tobytes()

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of non-empty pieces of at most ``width`` bytes, a power of two."""
        rows, columns = np.arange(len(pieces)), np.arange(width)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        token = np.zeros((len(pieces), width + 1), np.int32)  # the last column is past every end
        token[:, :width] = self.first[data].reshape(-1, width)
        after = np.tile(np.minimum(np.arange(1, width + 2, dtype=np.int32), width), (len(pieces), 1))
        after[rows, size - 1] = width
        before = np.tile(np.maximum(np.arange(-1, width, dtype=np.int32), 0), (len(pieces), 1))
        live = columns < size[:, None]

        tree = np.full((len(pieces), 2 * width), NO_SHORT_PAIR, np.int32)
        leaves = self._pair_keys(token[:, :-1], token[:, 1:], columns, width)
        tree[:, width:] = np.where(columns + 1 < size[:, None], leaves, NO_SHORT_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        while len(rows := rows[tree[rows, 1] != NO_SHORT_PAIR]):
            rank, at = np.divmod(tree[rows, 1], width)
            swallowed = after[rows, at]
            right, left = after[rows, swallowed], before[rows, at]
            token[rows, at], after[rows, at], before[rows, right] = rank, right, at
            live[rows, swallowed] = False
            tree[rows, width + swallowed] = NO_SHORT_PAIR
            ahead = self._pair_keys(rank, token[rows, right], at, width)
            tree[rows, width + at] = np.where(right < width, ahead, NO_SHORT_PAIR)
            has_left = at > 0
            behind = self._pair_keys(token[rows, left], rank, left, width)[has_left]
            tree[rows[has_left], width + left[has_left]] = behind
            several, node = np.concatenate([rows] * 3), np.concatenate([at, swallowed, left]) + width
            while node[0] > 1:
                node = node >> 1
                tree[several, node] = np.minimum(tree[several, 2 * node], tree[several, 2 * node + 1])

        ids, ends = token[:, :width][live].tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids of distinct matches of the split pattern."""
        found: dict[str, bytes] = {}
        by_width: dict[int, tuple[list[str], list[bytes]]] = defaultdict(lambda: ([], []))
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            rank = self.ranks.get(data)
            if rank is None:
                names, group = by_width[1 << (len(data) - 1).bit_length()]
                names.append(piece)
                group.append(data)
            else:
                found[piece] = rank.to_bytes(4, "little")
        for width, (names, group) in by_width.items():
            step = max(1, SIDE_BY_SIDE // width)
            for i in range(0, len(group), step):
                some = group[i : i + step]
                found.update(zip(names[i : i + step], self.merge(some, width) if len(some) >= FEW else map(self.merge_alone, some)))
        return found

    def encode_all(self, texts: list[str | None]) -> Iterable[np.ndarray]:
        """Token ids of each text; new words of about a million characters of text are merged together."""
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and chars < 1_000_000:
                chars, end = chars + len(texts[end] or ""), end + 1
            yield from self._encode_some([t or "" for t in texts[start:end]])
            start = end

    def _encode_some(self, texts: list[str]) -> Iterable[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        firsts, words = zip(*map(_words, texts))
        new = set().union(*words).difference(self.known)
        again = {w: self.older[w] for w in new if w in self.older}
        self.known.update(again)
        new.difference_update(again)
        # Letters alone are one match of the pattern together with the space before them.
        plain = list(filter(str.isalpha, new))
        spaced = [" " + w for w in plain]
        split = {w: self.split(" " + w) for w in new.difference(plain)}
        split_firsts = list(map(self.split, firsts))
        found = self.encode_pieces(set(chain(spaced, *split.values(), *split_firsts)))
        self.known.update(zip(plain, map(found.__getitem__, spaced)))
        self.known.update((w, b"".join(map(found.__getitem__, pieces))) for w, pieces in split.items())
        for pieces, rest in zip(split_firsts, words):
            yield np.frombuffer(b"".join([*map(found.__getitem__, pieces), *map(self.known.__getitem__, rest)]), "<i4")

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _words(text: str) -> tuple[str, list[str]]:
    """What stands before the text's first space, and its words; all is in the first if white space stands in a row."""
    if WHITE_SPACE_IN_A_ROW.search(text) or text.endswith(" "):
        return text, []
    first, *words = text.split(" ")
    return first, words


@lru_cache(maxsize=2)
def load_byte_pairs(vocabulary: str) -> BytePairs:
    """The encoder for a rank file, built once per Python worker."""
    return BytePairs(load_ranks(vocabulary))


def encode_text(text: str | Column, vocabulary: str) -> Column:
    """Token ids of a text column under the rank file ``vocabulary``."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        arrays = list(load_byte_pairs(vocabulary).encode_all(texts.to_pylist()))
        ends = pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32())
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *arrays]))

    return encoded(text)


def decode_tokens(ids: str | Column, vocabulary: str) -> Column:
    """The bytes that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        decode = load_byte_pairs(vocabulary).decode
        return pa.array([decode(ids.values.to_numpy().tolist()) for ids in lists], pa.binary())

    return decoded(ids)
