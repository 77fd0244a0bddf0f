"""Exact Jaccard join of documents on word shingles, as the groups that its links connect.

1. Candidates.  Of every set, the shingles with the smallest hashes are dealt out by hash:
   all of a short set, about a third of a long one.  Two sets that are similar enough must
   share a known number of these, so a set that shares fewer with all others together has no
   partner and goes.  Of the rest, each names the rarest shingles of which a partner must
   have one; sets that share one of them come into the same group.
2. Join.  Each group's sets are compared with signature trees (``signature_tree``).

No similar pair is missed, however common its shingles are.  Shingles travel in arrays,
one per bucket and task, not as rows.  Groups too large for one task are cut into blocks:
each block is joined by itself, then with one set of every connected part of the group, and
last with all sets outside the group's largest part, which covers every pair that is not
connected already.

Equal sets count as one until the end.  Null texts and texts without words link with nothing.
Documents with a null id are grouped like others; the smallest id leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.llm.shingles import shingle_sets
from geotables.llm.signature_tree import connect
from geotables.operators.graph import star_forest
from geotables.operators.skew import attach_classes
from geotables.session import reliable_checkpoint

WHOLE = 64  # shingles of a set that are always dealt out
BLOCK = 2000  # sets that one task joins at once
PACK = "bucket int, token array<long>, set array<long>, size array<int>, found array<int>"


def left_out(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's shingles are not dealt out.  Grows with the size, so the larger of two sets decides."""
    return np.maximum(size - WHOLE, 0) * (percent - 10) // 100


def least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """How many dealt-out shingles a set of this size shares with any set that is similar enough."""
    return -((np.maximum(size - WHOLE, 0) * (percent - 10) - percent * size) // 100)


def set_name(tokens: np.ndarray) -> int | None:
    """A 64-bit name of a set by its contents; None for the empty set."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def _packs(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the columns' values in arrays."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = pa.array(np.append(starts, len(bucket)), pa.int32())
    lists = []
    for name, kind in (("token", np.int64), ("set", np.int64), ("size", np.int32), ("found", np.int32)):
        values = columns[name].astype(kind)[order] if name in columns else np.zeros(0, kind)
        lists.append(pa.ListArray.from_arrays(ends if name in columns else pa.array([0] * len(ends), pa.int32()), values))
    return pa.record_batch([pa.array(bucket[starts], pa.int32()), *lists], ["bucket", "token", "set", "size", "found"])


def _unpacked(packs: pa.Table, *names: str) -> list[np.ndarray]:
    return [np.concatenate([c.flatten().to_numpy() for c in packs[name].chunks]) for name in names]


def _table(batch: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_batches([batch])


def _candidate_links(docs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of set names whose connected groups hold all similar pairs."""
    buckets = 2 * docs.rdd.getNumPartitions()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            names, tokens = [], []
            for own in shingle_sets(batch["text"].to_pylist()):
                name = set_name(own)
                if name is not None and name not in seen:
                    seen.add(name)
                    names.append((name, len(own)))
                    tokens.append(own[: len(own) - int(left_out(len(own), percent))])
            if names:
                name, size = np.array(names, np.int64).T
                counts, token = [len(t) for t in tokens], np.concatenate(tokens)
                bucket = (token % np.uint64(buckets)).astype(np.int32)
                yield _packs(bucket, token=token.view(np.int64), set=np.repeat(name, counts), size=np.repeat(size, counts))

    def shared(packs: pa.Table) -> pa.Table:
        """Shingles of more than one set, sent on by set."""
        token, name, size = _unpacked(packs, "token", "set", "size")
        order = np.lexsort((name, token))
        token, name, size = token[order], name[order], size[order]
        new = np.diff(token, prepend=token[0] ^ 1) != 0
        once = new | (np.diff(name, prepend=name[0] ^ 1) != 0)  # tasks may send the same set
        token, name, size, new = token[once], name[once], size[once], new[once]
        found = np.diff(np.append(np.flatnonzero(new), len(token)))
        found = np.repeat(found, found)
        many = found > 1
        return _table(_packs(name[many] % buckets, token=token[many], set=name[many], size=size[many], found=found[many]))

    def keys(packs: pa.Table) -> pa.Table:
        """For sets that share enough, the rarest shingles of which a partner must have one."""
        token, name, size, found = _unpacked(packs, "token", "set", "size", "found")
        order = np.lexsort((token, found, name))
        token, name, size = token[order], name[order], size[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(name, prepend=name[0] ^ 1)) if len(name) else np.zeros(0, np.int64)
        counts = np.diff(np.append(starts, len(name)))
        rank = np.arange(len(name)) - np.repeat(starts, counts)
        key = rank <= np.repeat(counts, counts) - least_shared(size, percent)
        return _table(_packs((token[key].view(np.uint64) % np.uint64(buckets)).astype(np.int32), token=token[key], set=name[key]))

    def links(packs: pa.Table) -> pa.Table:
        token, name = _unpacked(packs, "token", "set")
        order = np.lexsort((name, token))
        token, name = token[order], name[order]
        starts = np.flatnonzero(np.diff(token, prepend=token[0] ^ 1)) if len(token) else np.zeros(0, np.int64)
        first = np.repeat(name[starts], np.diff(np.append(starts, len(token))))
        pairs = np.unique(np.stack([name, first])[:, name != first], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    packs = docs.select("text").mapInArrow(deal, PACK)
    packs = packs.groupBy("bucket").applyInArrow(shared, PACK).groupBy("bucket").applyInArrow(keys, PACK)
    return packs.groupBy("bucket").applyInArrow(links, "a long, b long")


def _join_blocks(sets: DataFrame, percent: int, *block: str) -> DataFrame:
    """Links ``(a, b)`` found within each block of ``name, label, seen, text``."""

    def join(rows: pa.Table) -> pa.Table:
        labels = rows["label"].to_numpy()
        seen = rows["seen"].to_numpy()
        joined = connect(list(shingle_sets(rows["text"].to_pylist())), labels, percent, seen)
        pairs = np.unique(np.stack([labels, joined])[:, labels != joined], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    columns = [*block, "name", "label", "seen", "text"]
    return sets.select(columns).groupBy(*block).applyInArrow(join, "a long, b long")


def _across_blocks(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """All links, with those between blocks of the groups that have several."""
    several = sets.where("blocks > 1")
    for whole_parts in (False, True):
        forest = star_forest(links, "a", "b").select(F.col("a").alias("name"), F.col("b").alias("root"))
        labelled = reliable_checkpoint(
            several.join(forest, "name", "left").withColumn("label", F.coalesce("root", "name")).drop("root")
        )
        if whole_parts:  # every set outside the group's largest part
            parts = labelled.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
            largest = parts.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
            guests = labelled.join(largest, "group").where("label <> largest").drop("largest")
        else:  # one set of every part
            guests = labelled.where("name = label")
        chunks = guests.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("chunks"))
        guests = guests.join(chunks, "group").withColumns({
            "chunk": F.pmod(F.xxhash64("name"), "chunks").cast("int"),
            "seen": F.lit(False),
            "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        })
        hosts = labelled.join(chunks, "group").withColumns({
            "chunk": F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)), "seen": F.lit(True)
        })
        found = _join_blocks(hosts.unionByName(guests), percent, "group", "block", "chunk")
        links = reliable_checkpoint(links.unionByName(found))
    return links


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents link when their shingle sets' intersection is at least ``percent`` hundredths of
    the union; ``component_id`` is the smallest id that links reach.
    """
    docs = docs.select(F.xxhash64(doc_id, text).alias("doc"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_name(s)) for s in shingle_sets(batch["text"].to_pylist())]
            columns = [batch["doc"], batch["doc_id"], pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64())]
            yield pa.record_batch(columns, ["doc", "doc_id", "n_shingles", "name"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    named = reliable_checkpoint(docs.mapInArrow(name_sets, f"doc long, doc_id {kind}, n_shingles long, name long"))
    groups = star_forest(_candidate_links(docs, percent), "a", "b")
    groups = groups.select(F.col("a").alias("name"), F.col("b").alias("group")).unionByName(groups.select("b", "b").distinct().toDF("name", "group"))
    members = named.groupBy("name").agg(F.min("doc").alias("doc"), F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    members = reliable_checkpoint(members.where("name is not null"))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("sets"))
    sizes = reliable_checkpoint(sizes.withColumn("blocks", F.ceil(F.col("sets") / BLOCK).cast("int")))
    placed = attach_classes(groups, sizes, ["group"], "sets").join(members, "name").select("name", "group", "doc", "blocks")
    texts = docs.select("doc", "text").join(placed, "doc").dropDuplicates(["name"])
    sets = reliable_checkpoint(
        texts.select(
            "name", "group", "blocks", F.pmod(F.xxhash64("name"), "blocks").cast("int").alias("block"),
            F.col("name").alias("label"), F.lit(False).alias("seen"), "text",
        )
    )
    links = reliable_checkpoint(_join_blocks(sets, percent, "group", "block"))
    if sets.where("blocks > 1").take(1):
        links = _across_blocks(sets, links, percent)
        links = star_forest(links, "a", "b")
    roots = links.select(F.col("a").alias("name"), F.col("b").alias("root"))
    rooted = members.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = reliable_checkpoint(rooted.join(least, "root").select("name", "n", "component_id"))
    alone = named.where("name is null").withColumn("component_id", F.col("doc_id"))
    linked = attach_classes(named.where("name is not null"), classes, ["name"], "n")
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(columns).unionByName(alone.select(columns))
