"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and codes are indexed by the value of each. If two codes differ in
fewer than ``segments * (r + 1)`` bits, some segment differs in at most ``r``. So the search looks
up all segment values within a radius that grows one bit at a time, checks the codes it finds,
and ends as soon as the k-th best distance lies within what the radius has covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODE_BITS = 64
SEGMENTS = 4
SEGMENT_BITS = CODE_BITS // SEGMENTS
#: Codes that one task indexes, and queries that it answers, at most about.
INDEX_ROWS = 32_768
QUERY_ROWS = 4_096


def binary_codes(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``code`` of 64 bits: which entries of the vector are positive. Rows without a
    vector of 64 entries have no code and are left out."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, CODE_BITS)
            codes = np.packbits(vectors > 0, axis=1).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], ["id", "code"])

    kind = rows.schema[id_col].dataType.simpleString()
    whole = rows.where((F.size(vector_col) == CODE_BITS) & F.col(id_col).isNotNull())
    return whole.select(F.col(id_col).alias("id"), F.col(vector_col)).mapInArrow(encode, f"id {kind}, code long")


@lru_cache(maxsize=None)
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


class SegmentIndex:
    """The codes of one share of the rows, found by any of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        order = np.lexsort((ids, codes))
        self.codes, self.ids = codes[order], ids[order]
        self.orders, self.starts = [], []
        for values in self.segments(self.codes):
            self.orders.append(np.argsort(values, kind="stable"))
            self.starts.append(np.searchsorted(values[self.orders[-1]], np.arange((1 << SEGMENT_BITS) + 1)))

    @staticmethod
    def segments(codes: np.ndarray) -> list[np.ndarray]:
        return [(codes >> (k * SEGMENT_BITS)) & ((1 << SEGMENT_BITS) - 1) for k in range(SEGMENTS)]

    def nearest(self, code: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` codes next to ``code``; smaller ids win ties."""
        values = [int(v[0]) for v in self.segments(np.array([code], np.int64))]
        distances = np.full(len(self.codes), CODE_BITS + 1, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for value, order, starts in zip(values, self.orders, self.starts):
                near = value ^ flips(radius)
                begin, count = starts[near], starts[near + 1] - starts[near]
                begin, count = begin[count > 0], count[count > 0]
                places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                found = order[places]
                distances[found] = np.bitwise_count((self.codes[found] ^ code).view(np.uint64))
            covered = SEGMENTS * (radius + 1) - 1
            if np.count_nonzero(distances <= covered) >= k:
                break
        seen = np.flatnonzero(distances <= CODE_BITS)
        best = seen[np.lexsort((self.ids[seen], distances[seen]))[:k]]
        return self.ids[best], distances[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` (``id``, ``code``) its ``k`` nearest other rows of ``codes``
    by Hamming distance, smaller ids first among equals: ``query_id``, ``rank`` from 1,
    ``neighbour_id``, ``distance``. Ids are whole numbers; repeated rows count once. A query
    with fewer other rows gets them all.

    Of equal codes only the ``k + 1`` smallest ids can be among the nearest, and equal query
    codes are answered once, so large groups of copies cost no more than single rows.
    """
    want = k + 1  # a query may find itself
    shared = codes.distinct().withColumn("_share", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["code", "_share"], ["code"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        shared = shared.withColumn("_rank", rank).where(F.col("_rank") <= want)
    index = shared.select("id", "code")
    asked = queries.select("code").distinct()
    shares, blocks = 1 + codes.count() // INDEX_ROWS, 1 + queries.count() // QUERY_ROWS
    # Every share of the codes meets every block of the queries in one task.
    index = (index.withColumn("share", F.pmod(F.xxhash64("code"), F.lit(shares)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int"))
             .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        own = SegmentIndex(rows.column("code").to_numpy(), rows.column("id").to_numpy())
        found = [(code, *own.nearest(code, want)) for code in wanted.column("code").to_pylist()] if len(rows) else []
        return pa.table({
            "code": pa.array([c for c, ids, _ in found for _ in ids], pa.int64()),
            "neighbour_id": pa.array([i for _, ids, _ in found for i in ids.tolist()], pa.int64()),
            "distance": pa.array([d for _, _, far in found for d in far.tolist()], pa.int32())})

    near = index.groupBy("share", "block").cogroup(asked.groupBy("share", "block")).applyInArrow(
        search, "code long, neighbour_id long, distance int")
    order = Window.partitionBy("code").orderBy("distance", "neighbour_id")
    near = near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= want)
    lists = near.groupBy("code").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias("_near"))
    others = F.slice(F.filter("_near", lambda x: x["neighbour_id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("id").alias("query_id"), "code").distinct().join(lists, "code")
            .select("query_id", F.posexplode(others).alias("_rank", "_found"))
            .select("query_id", (F.col("_rank") + 1).alias("rank"), "_found.neighbour_id", "_found.distance"))
