"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.session import checkpoint

# Above this many rows a lookup side is joined by shuffling instead of being shipped
# whole to every task.
BROADCAST_MAX_ROWS = 200_000
# A key with more than one in this many rows is heavy; so there are fewer heavy keys than this.
HEAVY_SHARE = 200


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (checked by
    counting at most ``max_rows + 1`` of them); otherwise unchanged, so the planner shuffles.

    Used where the other side is heavy to move (raw file bytes), so the choice must be made
    before any shuffle is written rather than adaptively after it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def heavy_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that hold more than one in ``HEAVY_SHARE`` rows of ``df``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))  # one row
    return counts.crossJoin(F.broadcast(total)).where(F.col("_rows") * HEAVY_SHARE > F.col("_total")).select(key)


def lookup_left_join(df: DataFrame, lookup: DataFrame, key: str, max_rows: int | None = None) -> DataFrame:
    """``df`` left-joined to ``lookup``, which has each ``key`` once.

    A small lookup is sent to every task. With a large one, only the entries of heavy keys are, and
    only the other rows of ``df`` are shuffled, so that no task gets all rows of a heavy key.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return df.join(F.broadcast(lookup), key, "left")
    heavy = F.broadcast(checkpoint(heavy_keys(df, key)))
    common = df.join(heavy, key, "left_semi").join(F.broadcast(lookup.join(heavy, key, "left_semi")), key, "left")
    return common.unionByName(df.join(heavy, key, "left_anti").join(lookup, key, "left"))
