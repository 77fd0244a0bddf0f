"""Vector codes, lexical search and passage dedup against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from geotables.llm import passage_dedup, vector_codes
from geotables.llm.lexical_search import rank_documents, share_sums
from geotables.llm.passage_dedup import drop_repeated_passages
from geotables.llm.vector_codes import compress_vectors

DOCS = "doc_id long, text string, id string, doc string, start string, row string, _id string"


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d", "e") for i, t in rows], DOCS)


def plain_codes(vectors, parts, entries, rounds):
    x = np.array([[math.floor(1024 * c) for c in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def judge():
        distance = np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        return distance.argmin(2), distance.min(2).sum(1)

    for _ in range(rounds):
        code, _ = judge()
        for p in range(parts):
            for e in range(books.shape[1]):
                if len(members := x[code[:, p] == e, p]):
                    books[p, e] = members.sum(0) // len(members)
    return *judge(), books


@pytest.mark.parametrize("spread", [1.0, 20_000.0])
def test_vector_codes_equal_plain_rounds(spark, spread):
    rng = random.Random(4)
    hot = [rng.uniform(-spread, spread) for _ in range(8)]
    good = [[rng.uniform(-spread, spread) for _ in range(8)] if i % 3 else hot for i in range(300)]
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] * 8, [1.0] * 4, [1e30] * 8]
    rows = [(i, v, i % 5 or None, "k") for i, v in enumerate([*good, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, entry string")
    codes, books = compress_vectors(table, entries=16, rounds=3)
    code, error, want = plain_codes(good, 4, 16, 3)
    assert (books == want).all()
    found = {r["kept"]["vec_id"]: (r["code"], r["error"]) for r in codes.collect()}
    assert found == {i: (code[i].tolist(), error[i]) for i in range(300)}


def test_vector_codes_of_few_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    codes, books = compress_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0])] * 3, schema))
    assert [(r["code"], r["error"]) for r in codes.collect()] == [([0, 0, 0, 0], 0)] * 3
    assert books.shape == (4, 3, 1)
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 6)], schema))


def test_nearest_prefers_the_lower_index_of_equal_entries():
    to, error = vector_codes.nearest(np.array([[1, 1], [5, 5]]), np.array([[0, 1], [2, 1], [5, 5], [5, 5]]))
    assert (to.tolist(), error.tolist()) == ([0, 2], [1, 0])


def test_shared_sums_add_up_to_the_items():
    rng = random.Random(5)
    groups = [rng.sample(range(60), 8) for _ in range(6)]
    items = [sorted({*rng.choice(groups), *rng.choice(groups), *rng.sample(range(60), 3)}) for _ in range(80)]
    rounds, left = share_sums(items, 60)
    sums = [{t: 1} for t in range(60)]
    for pairs in rounds:
        sums += [Counter(sums[a]) + Counter(sums[b]) for a, b in pairs]
    for item, nodes in zip(items, left):
        assert sum((Counter(sums[n]) for n in nodes), Counter()) == dict.fromkeys(item, 1)
    assert sum(map(len, rounds)) + sum(map(len, left)) < sum(map(len, items)) / 2


def plain_ranks(docs, items, best):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counts = [(d, c) for d, t in docs if (c := Counter(terms(t)))]
    n, length = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    for item, own in wanted.items():
        scores = []
        for d, c in counts:
            m = 50 + 50 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in own if c[t]
            )
            if score:
                scores.append((-score, d))
        yield from ((item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:best], 1))


def test_ranked_documents_equal_plain_scores(spark, monkeypatch):
    rng = random.Random(6)
    words = ["Ab", "ab", "É", "é", "x1", "日本", "_", "a_b", "\x85", "don't", "\x00", "q-r", *(f"w{i}" for i in range(40))]
    texts = [None, "", " _ ", "w1 " * 50_000, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300))]
    docs = [*enumerate(texts), (7, texts[7])]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)] + [(3, "w3 w4"), (40, None), (41, "—!"), (42, "")]
    monkeypatch.setattr("geotables.llm.lexical_search.ITEMS_AT_ONCE", 11)
    found = rank_documents(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranks(docs, [i for i in items if i[1]], 7))


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(frame(spark, []), items).count() == 0
    assert rank_documents(frame(spark, [(1, "a b")]), items.limit(0)).count() == 0


def plain_removal(texts):
    """Per text in order: what stays of its bytes, and the ranges that go."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - 99):
            if (passage := data[i : i + 100]) in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(passage)
        edges = [i for i in range(len(gone)) if gone[i] != (gone[i - 1] if i else 0)]
        out.append((bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def passages(seed):
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcdé ", k=rng.randint(60, 400))) for _ in range(8)]
    texts = [None, "", "x" * 99, "x" * 100, "y" * 3000, "ab" * 700, "y" * 150, shared[0], shared[0], "z" * 101]
    for _ in range(250):
        bits = []
        for _ in range(rng.randint(1, 4)):
            copied = rng.choice(shared)
            start = rng.randint(0, len(copied) // 2)
            bits += [copied[start : start + rng.randint(30, 400)], "".join(rng.choices("abcdefgh", k=rng.randint(0, 90)))]
        texts.append("".join(bits))
    return texts


@pytest.mark.parametrize("together", [1, 5000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(passage_dedup, "TOGETHER", together)
    texts = passages(8)
    rows = drop_repeated_passages(frame(spark, enumerate(texts))).collect()
    found = {r["row"]["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in rows}
    assert [found[i] for i in range(len(texts))] == plain_removal(texts)


def test_bundles_hold_every_suffix_once_when_long_texts_are_cut(monkeypatch):
    monkeypatch.setattr(passage_dedup, "BYTES", 333)
    data = [(t or "").encode() for t in passages(9)]
    starts = [[] for _ in data]
    for text, start, n, _, _ in passage_dedup.bundles(data):
        for t, s, k in zip(text.tolist(), start.tolist(), n.tolist()):
            starts[t] += range(s, s + k)
    assert starts == [list(range(max(0, len(d) - 99))) for d in data]


def test_passages_of_repeated_rows_and_empty_tables(spark):
    assert drop_repeated_passages(frame(spark, [])).count() == 0
    text = "".join(random.Random(7).choices("abc", k=200))
    rows = drop_repeated_passages(frame(spark, [(1, text), (1, text), (2, text), (None, "-" + text)])).collect()
    # A missing id comes first; rows that repeat an id and its text share their fate.
    assert sorted((r["row"]["doc_id"] or 0, len(r["kept"])) for r in rows) == [(0, 201), (1, 0), (1, 0), (2, 0)]
