"""Find documents with identical texts; the one with the largest id owns the text.

Texts are dealt out by byte length and content hash.  Each task inserts whole byte
strings into a radix trie with compressed edges, whose terminal nodes keep the owner and
the number of copies.  Equality is that of the bytes, not of the hash; the hash stands
before the text in the trie's keys only to keep subtrees of equal size.

Every task first builds a trie of its own input and sends on each distinct text once, so
a text that a third of all documents share arrives once per input task.  When a trie
outgrows its memory, its largest subtree leaves it: before the shuffle as groups that are
complete later, after it into a temporary file of the task, to be merged at the end.

Null counts as the empty text.  Rows that repeat an id together with its text are copies
of each other that all stay.  A null id owns a text only if no other id has it.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.operators.skew import attach_classes
from geotables.session import reliable_checkpoint

TRIE_BYTES = 96 << 20  # key bytes that a task's trie holds before a subtree leaves it
BATCH_BYTES = 8 << 20
HASH_BYTES = 8
Group = tuple[bytes, int | None, int]  # key, owner, copies


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Node:
    __slots__ = ("children", "copies", "label", "owner")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


class PatriciaTrie:
    """Byte strings with the largest id and the number of their copies."""

    def __init__(self):
        self.root = _Node(b"")
        self.branch_bytes: dict[int, int] = {}  # key bytes under each first byte

    def insert(self, key: bytes, owner: int | None, copies: int = 1) -> None:
        """Add copies of a non-empty key."""
        node, depth, added = self.root, 0, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                added = len(child.label)
                depth = len(key)
            else:
                same = _common(child.label, key[depth : depth + len(child.label)])
                if same < len(child.label):  # split the edge where the keys part
                    upper = node.children[key[depth]] = _Node(child.label[:same])
                    child.label = child.label[same:]
                    upper.children[child.label[0]] = child
                    child = upper
                depth += same
            node = child
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner
        node.copies += copies
        self.branch_bytes[key[0]] = self.branch_bytes.get(key[0], 0) + added

    def take(self, first: int) -> Iterator[Group]:
        """Remove the subtree under a first byte and return its groups."""
        self.branch_bytes.pop(first)
        below = [(b"", self.root.children.pop(first))]
        while below:
            before, node = below.pop()
            key = before + node.label
            if node.copies:
                yield key, node.owner, node.copies
            below += [(key, child) for child in node.children.values()]

    def take_largest(self) -> tuple[int, Iterator[Group]]:
        """Remove the subtree with most key bytes."""
        first = max(self.branch_bytes, key=self.branch_bytes.get)
        return first, self.take(first)

    def full(self) -> bool:
        return sum(self.branch_bytes.values()) > TRIE_BYTES


def _own_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct texts of one task's rows, each with its owner and copies so far."""

    def groups() -> Iterator[Group]:
        trie = PatriciaTrie()
        for batch in batches:
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(key.to_bytes(HASH_BYTES, "big", signed=True) + text, doc_id)
                if trie.full():
                    yield from trie.take_largest()[1]
        for first in list(trie.branch_bytes):
            yield from trie.take(first)

    names = ["n_bytes", "content_hash", "text", "owner", "copies"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    rows, size = [], 0
    for key, owner, copies in groups():
        text = key[HASH_BYTES:]
        rows.append((len(text), int.from_bytes(key[:HASH_BYTES], "big", signed=True), text, owner, copies))
        size += len(text)
        if size > BATCH_BYTES:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _all_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owner and number of copies of every text dealt to one task, by the text's SHA-256."""
    trie, spilled = PatriciaTrie(), {}

    def rows(groups: Iterator[Group]) -> pa.RecordBatch:
        found = [(hashlib.sha256(key[HASH_BYTES:]).hexdigest(), owner, copies) for key, owner, copies in groups]
        columns = zip(*found) if found else ((), (), ())
        kinds = (pa.string(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["text_sha256", "keep_id", "group_size"])

    for batch in batches:
        for key, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(key.to_bytes(HASH_BYTES, "big", signed=True) + text, owner, copies)
            if trie.full():
                first, groups = trie.take_largest()
                file = spilled.setdefault(first, tempfile.TemporaryFile())
                for group in groups:
                    pickle.dump(group, file)
    for first, file in spilled.items():
        if first not in trie.branch_bytes:
            trie.branch_bytes[first] = 0
        size = file.tell()
        file.seek(0)
        while file.tell() < size:
            trie.insert(*pickle.load(file))
        file.close()
        yield rows(trie.take(first))
    for first in list(trie.branch_bytes):
        yield rows(trie.take(first))


def text_owners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` and ``group_size``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(whole).alias("content_hash"), whole.cast("binary").alias("text"))
    own = keyed.mapInArrow(_own_groups, "n_bytes long, content_hash long, text binary, owner long, copies long")
    dealt = own.repartition("n_bytes", "content_hash").select("content_hash", "text", "owner", "copies")
    return dealt.mapInArrow(_all_groups, "text_sha256 string, keep_id long, group_size long")


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    owners = reliable_checkpoint(text_owners(docs, doc_id, text))
    sums = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    return attach_classes(sums, owners, ["text_sha256"], "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
