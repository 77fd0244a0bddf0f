"""Connected components of an undirected edge list by alternating star operations.

First, every task turns the edges it reads into stars: the smallest vertex of what they
connect and all others around it.  Edges that fit into one task are done after this.
Otherwise star operations connect what different tasks saw: a large star links every larger
neighbour of a vertex to the smallest vertex among the vertex and its neighbours; a small
star does so for the smaller ones.  The number of rounds grows with the logarithm of the
longest path.  The loop ends when all components are stars.

The minimum per vertex is a partial, then final aggregate.  It also counts the vertex's
edges, so the join back spreads the edges of hubs over all tasks.  Each step is
checkpointed, which cuts the lineage.  The loop on the driver runs over rounds, never
over data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotables.operators.skew import attach_classes
from geotables.session import reliable_checkpoint

EDGES_AT_ONCE = 250_000  # edges that a task holds in memory


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vertex of the edges but the smallest of its component, and that smallest vertex."""
    vertices, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(vertices))
    while (root[left] != root[right]).any():
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    outer = root != np.arange(len(vertices))
    return vertices[outer], vertices[root[outer]]


def _stars_in_tasks(edges: DataFrame) -> DataFrame:
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= EDGES_AT_ONCE:
                yield from as_stars(waiting)
                waiting, size = [], 0
        if size:
            yield from as_stars(waiting)

    def as_stars(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        found = stars(rows["a"].to_numpy(), rows["b"].to_numpy())
        return pa.table(dict(zip("ab", found))).to_batches()

    return edges.mapInArrow(joined, "a long, b long")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count(F.lit(1)).alias("n"))
    linked = attach_classes(both.where("b > a"), reliable_checkpoint(least), ["a"], "n")
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` lead from larger to smaller vertices."""
    least = reliable_checkpoint(edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")))
    linked = attach_classes(edges, least, ["a"], "n").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.where("a <> b").unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every vertex leads to one smaller vertex at most, and none leads to a vertex that leads on."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.lit(None).cast("long").alias("b")))
    ends = both.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"), F.max(F.isnull("b")).alias("inner"))
    return ends.where("least <> most or (inner and least is not null)").isEmpty()


def star_forest(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(a, b)`` for every vertex but the smallest of its component; ``b`` is that smallest vertex."""
    proper = edges.select(F.greatest(src, dst).cast("long").alias("a"), F.least(src, dst).cast("long").alias("b")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))
    )
    forest = reliable_checkpoint(_stars_in_tasks(proper))
    while (many := forest.count() > EDGES_AT_ONCE) and not _all_stars(forest):
        forest = reliable_checkpoint(_small_star(reliable_checkpoint(_large_star(forest))))
        forest = reliable_checkpoint(_stars_in_tasks(forest))
    return reliable_checkpoint(forest.distinct() if many else _stars_in_tasks(forest.coalesce(1)))


def connected_components(edges: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """``(entity_id, component_id)`` for every vertex; component_id is the smallest vertex number reachable."""
    vertices = edges.select(F.explode(F.array(src, dst)).alias("a")).where("a is not null").distinct()
    return vertices.join(star_forest(edges, src, dst), "a", "left").select(
        F.col("a").alias("entity_id"), F.coalesce("b", "a").alias("component_id")
    )


# Reference SQL: every vertex's label is the smallest vertex that reaches it
# (labels only spread to larger vertices, which the component minimum always may).
RELATION_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT source_id AS a, target_id AS b FROM relations
  WHERE source_id IS NOT NULL AND target_id IS NOT NULL AND source_id <> target_id
  UNION
  SELECT target_id, source_id FROM relations
  WHERE source_id IS NOT NULL AND target_id IS NOT NULL AND source_id <> target_id
), v AS (
  SELECT source_id AS v FROM relations WHERE source_id IS NOT NULL
  UNION SELECT target_id FROM relations WHERE target_id IS NOT NULL
), lbl(v, c) AS (
  SELECT v, v FROM v
  UNION
  SELECT e.b, l.c FROM lbl l JOIN e ON l.v = e.a WHERE l.c < e.b
)
SELECT v AS entity_id, min(c) AS component_id FROM lbl GROUP BY v
"""
