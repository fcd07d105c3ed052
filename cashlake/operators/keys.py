"""Dense surrogate keys by first appearance, and keep-first deduplication.

Keys number the distinct members 1..n in order of the row where each first appears.
Numbering happens after aggregation, so only members (not ledger rows) are sorted, and it
never funnels them through one task: members are range-partitioned by position, sorted
within each range and written once (so every row's range and place in it are fixed), and
a small table of range sizes (one row per range) supplies each range's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashlake.operators.joins import broadcast_if_small
from cashlake.session import checkpoint

DEFAULT_RANGES = 64


def default_ranges(spark) -> int:
    """Ranges to number in parallel: the shuffle partition count, two at least (a non-numeric setting such as 'auto' gives ``DEFAULT_RANGES``)."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_RANGES))
    count = int(setting) if str(setting).isdigit() else DEFAULT_RANGES
    return max(2, count)


def range_index(position: Column, cuts: Column) -> Column:
    """Index of the range holding ``position``: how many of the ascending ``cuts`` lie
    below it (one linear pass over a short array)."""
    return F.size(F.filter(cuts, lambda cut: cut < position))


def dense_keys(members: DataFrame, order_col: str, key_col: str,
               tie_breakers: Sequence[str] = (), ranges: int | None = None,
               group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``key_col`` numbering the rows of ``members`` 1..n by ``order_col`` (then
    ``tie_breakers``), without gaps; with ``group_cols``, numbering restarts in each group.

    Members are range-partitioned into ``ranges`` partitions by (groups, order) and sorted
    within them; each row's partition and index are recorded and the result is
    checkpointed, so later reads see the same placement. A row's key is the count of its
    group's members in earlier partitions plus its place within its own partition.
    """
    if ranges is None:
        ranges = default_ranges(members.sparkSession)
    groups = list(group_cols)
    order = [*groups, order_col, *tie_breakers]
    placed = (members.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id()))
    placed = checkpoint(placed)
    stats = placed.groupBy(*groups, "_part").agg(
        F.min("_index").alias("_start"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(*groups, "_part", "_start",
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    # Ranges are few; with very many groups there can be too many rows to ship.
    return (placed.join(broadcast_if_small(offsets) if groups else F.broadcast(offsets), [*groups, "_part"])
            .withColumn(key_col, (F.col("_offset") + F.col("_index") - F.col("_start") + 1).cast("bigint"))
            .drop("_part", "_index", "_start", "_offset"))


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str,
               columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``columns`` from the row with the smallest
    ``order_col``, plus that smallest position as ``order_col``.

    Unlike ``dropDuplicates`` the kept row is the earliest, not an arbitrary one. The
    aggregation is partial per partition, so a hot key costs one row per partition in the
    shuffle whatever its size.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order_col))
    return (df.groupBy(*keys)
            .agg(picked.alias("_first"), F.min(order_col).alias(order_col))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns], order_col))


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str,
              columns: Sequence[str]) -> DataFrame:
    """Like ``keep_first`` but values come from the row with the largest ``order_col``;
    ``order_col`` still carries the smallest position (first appearance)."""
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order_col))
    return (df.groupBy(*keys)
            .agg(picked.alias("_last"), F.min(order_col).alias(order_col))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in columns], order_col))


def fetch_by_position(keyed: DataFrame, rows: DataFrame, position_col: str) -> DataFrame:
    """Attach to each ``keyed`` member the ``rows`` row at its position (``position_col``
    is unique in ``rows``). The members are few and already written, so they are shipped
    to every task after a size check and ``rows`` is read once without a shuffle; beyond
    the limit both sides are shuffled on the position."""
    return rows.join(broadcast_if_small(keyed), position_col)


def first_appearance(df: DataFrame, member: Column, member_name: str,
                     order_col: str = "row_ord") -> DataFrame:
    """Distinct members with the position of the row where each first appears."""
    return (df.select(member.alias(member_name), F.col(order_col))
            .groupBy(member_name).agg(F.min(order_col).alias(order_col)))
