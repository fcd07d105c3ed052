"""Connected components of very large graphs by alternating star operations.

Each task first connects what its own edges connect, which is all there is to do for a graph that
one task can hold. Then each round hangs every node onto the smallest node it knows of, first together with its larger
neighbours, then with its smaller ones. Long chains shrink by a factor each round, so the number
of rounds grows with the logarithm of the longest one, and rounds go on until nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.session import checkpoint

#: Edges that one task connects at a time, at most.
TASK_EDGES = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges between ``a`` and ``b``, each with the smallest that it is connected with."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = places[:len(a)], places[len(a):], np.arange(len(nodes))
    while len(a):
        # Roots are hung onto smaller ones, and then every node onto its root.
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def _connect_within_tasks(edges: DataFrame, tasks: int) -> DataFrame:
    """Edges from every node to the smallest that it is connected with by the edges of its task."""
    types = [edges.schema[c].dataType.simpleString() for c in ("a", "b")]
    most = TASK_EDGES

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def connected() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            found = smallest_reachable(*(table.column(c).to_numpy() for c in ("a", "b")))
            yield from pa.table([pa.array(x, table.schema.field("a").type) for x in found], ["a", "b"]).to_batches(10_000)
            held.clear()

        for batch in batches:
            if held and sum(x.num_rows for x in held) + batch.num_rows > most:
                yield from connected()
            held.append(batch)
        if held:
            yield from connected()

    return edges.coalesce(tasks).mapInArrow(connect, f"a {types[0]}, b {types[1]}")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("_near")).select("a", F.least("a", "_near").alias("_root"))
    return (both.where(F.col("b") > F.col("a")).join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("_root").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Edges run from the
    larger to the smaller node."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("_root"))
    moved = edges.join(smallest, "a").where(F.col("b") != F.col("_root")).select(F.col("b").alias("a"), F.col("_root").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("_root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``), where the
    component is the smallest node that can be reached. Loops and repeated edges don't matter;
    edges with a null end are left out."""
    links = checkpoint(edges.where(F.col("a") != F.col("b")).select("a", "b"))
    tasks = 1 + links.count() // TASK_EDGES
    links = checkpoint(_connect_within_tasks(links, tasks))
    if tasks == 1:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    links, before = checkpoint(links.where(F.col("a") != F.col("b")).distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = checkpoint(_small_star(_large_star(links)))
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
