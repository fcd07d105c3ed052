"""Streaming watchers over the object-store listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cashlake.functions.parsing import day_difference_floor
from cashlake.operators.manifest import (
    FILE_TIME,
    GOLD_PREFIX,
    SILVER_PREFIX,
    STALE_AFTER_DAYS,
    table_versions,
    valid_exports,
)
from cashlake.streaming.batches import write_batch

_EPOCH = dt.datetime(1970, 1, 1)


def newest_export_state(listing_stream: DataFrame) -> DataFrame:
    """Per folder, the valid export with the latest time (ties to the smaller path) seen so
    far: a streaming aggregation whose state holds one row per folder."""
    exports = valid_exports(listing_stream)
    age_key = -F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(FILE_TIME))
    best = F.min(F.struct(age_key.alias("k"), F.col("path"), F.col("object_id"), F.col(FILE_TIME),
                          F.col("size_bytes")))
    return exports.groupBy("source").agg(best.alias("_best")).select(
        "source", "_best.object_id", "_best.path", f"_best.{FILE_TIME}", "_best.size_bytes")


def start_newest_exports(listing_stream: DataFrame, checkpoint_dir: str, output_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each folder's newest valid export current in ``output_dir``."""
    return (newest_export_state(listing_stream).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, batch_id: write_batch(df, output_dir, batch_id))
            .trigger(availableNow=available_now).start())


def table_freshness_state(listing_stream: DataFrame) -> DataFrame:
    """Per logical modelled or refined table, its newest version time seen so far."""
    versions = table_versions(listing_stream, (GOLD_PREFIX, SILVER_PREFIX))
    return versions.groupBy("tabela").agg(F.max(FILE_TIME).alias("ultima_versao"))


def start_freshness_alerts(listing_stream: DataFrame, checkpoint_dir: str, output_dir: str,
                           as_of: dt.datetime, available_now: bool = True,
                           max_age_days: int = STALE_AFTER_DAYS) -> StreamingQuery:
    """Keep every table's newest version and its staleness at ``as_of`` current."""
    def publish(df: DataFrame, batch_id: int) -> None:
        age = day_difference_floor(F.col("ultima_versao"), F.lit(as_of).cast("timestamp_ntz"))
        write_batch(df.select("tabela", "ultima_versao", age.alias("idade_dias"),
                              (age > max_age_days).alias("desatualizada")), output_dir, batch_id)

    return (table_freshness_state(listing_stream).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
            .trigger(availableNow=available_now).start())
