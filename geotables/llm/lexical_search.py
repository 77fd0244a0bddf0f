"""Rank documents for many search items at once, sharing the work that items have in common.

Terms are runs of letters and digits (every character beyond ASCII counts as a letter),
A-Z in lower case.  A document's score for an item is the sum over the item's distinct
terms of ``w * ((10**9 * tf) div (1000 * tf + 20 * m))``, where the weight ``w`` falls with
the number of documents that hold the term and ``m`` grows with the document's length.
All sums are whole numbers, so they may be taken in any order.

That freedom is used: items that share terms share partial sums.  ``share_sums`` looks for
pairs of terms that stand together in several items, replaces each by one new sum, and
repeats this with the new sums until no pair is shared.  The result is a graph of
additions.  Every task evaluates it once per document, all items together, and keeps its
best documents per item; the best of those are the result.

Each text is cut into terms once.  What is stored of it are its length and its counts of
terms that occur in an item.  Items are taken a thousand at a time, so what is sent to the
tasks does not grow with their number.

Null and empty texts hold no terms and never rank.  Rows that repeat an item's id are one
item with the terms of all.  Document and item ids are whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotables.session import reliable_checkpoint, ship_package

ITEMS_AT_ONCE = 1000
CELLS = 1 << 21  # sums held at once by a task: graph nodes times documents
_LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def count_terms(text: bytes | None) -> Counter[bytes]:
    """The terms of a text in UTF-8 and how often each occurs."""
    return Counter((text or b"").translate(_LETTERS).split())


def share_sums(items: list[list[int]], n_terms: int) -> tuple[list[list[tuple[int, int]]], list[list[int]]]:
    """Additions that several ``items`` (lists of distinct term numbers) need, and what is left of each item.

    The additions come in rounds; those of one round use only terms and sums of earlier
    ones.  The first addition makes number ``n_terms``, the next ``n_terms + 1``, and so on.
    """
    rounds: list[list[tuple[int, int]]] = []
    made = n_terms
    while True:
        holders: dict[int, list[int]] = {}
        for i, item in enumerate(items):
            for node in item:
                holders.setdefault(node, []).append(i)
        # Terms of the same items end up side by side, so neighbours are the pairs worth counting.
        items = [sorted(item, key=lambda node: (-len(holders[node]), holders[node], node)) for item in items]
        pairs = Counter(pair for item in items for pair in zip(item, item[1:]))
        number: dict[tuple[int, int], int] = {}
        left = []
        for item in items:
            nodes, i = [], 0
            while i < len(item):
                pair = tuple(item[i : i + 2])
                if pairs[pair] > 1:
                    nodes.append(number.setdefault(pair, made + len(number)))
                    i += 2
                else:
                    nodes.append(item[i])
                    i += 1
            left.append(nodes)
        if not number:
            return rounds, items
        rounds.append(list(number))
        items, made = left, made + len(number)


class Scorer:
    """Scores of all items for batches of documents, and the best documents seen so far."""

    def __init__(self, item_ids: list[int], items: list[list[int]], weights: list[int], n: int, length: int, best: int):
        self.rounds, left = share_sums(items, len(weights))
        self.item_ids, self.weights = np.array(item_ids, np.int64), np.array(weights, np.int64)
        self.parts, self.starts = np.concatenate(left), np.cumsum([0, *map(len, left[:-1])])
        self.nodes = len(weights) + sum(map(len, self.rounds))
        self.n, self.length, self.best = n, length, best

    def scores(self, words: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """Items by documents, from each document's length and (document, term, count) triples."""
        m = 50 + np.array([50 * int(w) * self.n // self.length for w in words], np.int64)
        sums = np.zeros((self.nodes, len(words)), np.int64)
        sums[term, doc] = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
        at = len(self.weights)
        for pairs in self.rounds:
            first, second = np.array(pairs).T
            sums[at : at + len(pairs)] = sums[first] + sums[second]
            at += len(pairs)
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)

    def top(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents per item of ``doc_id, words, terms, counts`` batches."""
        item, doc, score = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(self.item_ids), np.int64)
        step = max(1, CELLS // self.nodes)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                terms, counts = part["terms"], part["counts"]
                held = np.repeat(np.arange(part.num_rows), np.diff(terms.offsets.to_numpy()))
                found = self.scores(
                    part["words"].to_numpy(), held, terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                )
                i, d = np.nonzero(found >= least[:, None])
                item, doc = np.append(item, i), np.append(doc, part["doc_id"].to_numpy()[d])
                score = np.append(score, found[i, d])
                order = np.lexsort((doc, -score, item))
                item, doc, score = item[order], doc[order], score[order]
                place = np.arange(len(item)) - np.searchsorted(item, item)
                last = place == self.best - 1
                least[item[last]] = score[last]
                item, doc, score = (a[place < self.best] for a in (item, doc, score))
        yield pa.record_batch([pa.array(self.item_ids[item]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])


def _matches(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document with a term: ``doc_id, words`` and its counts of the numbered ``terms``."""

    def matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if counts := count_terms(text):
                    held = sorted(terms[t] for t in counts.keys() & terms.keys())
                    rows.append((doc_id, counts.total(), held, [counts[names[t]] for t in held]))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    names = list(terms)
    lists = pa.list_(pa.int32())
    schema = pa.schema([("doc_id", pa.int64()), ("words", pa.int64()), ("terms", lists), ("counts", lists)])
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return columns.mapInArrow(matched, "doc_id long, words long, terms array<int>, counts array<int>")


def _rank_some(docs: DataFrame, items: dict[int, set[bytes]], best: int) -> DataFrame:
    names = sorted(set().union(*items.values()))
    terms = {name: i for i, name in enumerate(names)}
    found = reliable_checkpoint(_matches(docs, terms))
    size = found.agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("length")).first()
    held = dict(found.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = [math.floor(1000 * math.log((2 * size["n"] + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(names))]
    numbered = [sorted(terms[t] for t in item) for item in items.values()]
    scorer = Scorer(list(items), numbered, weights, size["n"], size["length"] or 1, best)
    return found.mapInArrow(scorer.top, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents (``doc_id, text``) for each of the ``items`` (``item_id, text``).

    Columns: ``item_id, rank, doc_id, score``.  Only scores above 0 rank; equal scores rank
    by document id.
    """
    ship_package(docs.sparkSession)
    parts, after = [], None
    known = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    while True:
        later = known if after is None else known.where(F.col("item_id") > after)
        ids = [r[0] for r in later.select("item_id").distinct().orderBy("item_id").limit(ITEMS_AT_ONCE).collect()]
        if not ids:
            break
        after, held = ids[-1], {}
        for row in later.where(F.col("item_id") <= after).distinct().toLocalIterator():
            held.setdefault(row["item_id"], set()).update(count_terms(row["text"].encode()))
        held = {i: terms for i, terms in sorted(held.items()) if terms}
        if held:
            parts.append(_rank_some(docs, held, best))
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")
