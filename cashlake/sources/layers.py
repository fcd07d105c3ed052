"""Reading and writing lake layers as Parquet directories, plus small JSON records."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: Names the versions that were made current, one record each, the last of which counts.
CURRENT_MARKER = "_current"


class MissingLayer(FileNotFoundError):
    """A layer that a job needs has not been written."""


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Snappy Parquet directory, replacing what was there."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def write_layer(df: DataFrame, path: str) -> dict:
    """Write ``df`` like ``write_table`` and return what was written: path, row count,
    column names and write time. The row count is observed while the rows are written,
    so no second pass counts them."""
    observation = Observation(f"write-{uuid.uuid4().hex[:8]}")
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return {"path": path, "rows": observation.get["rows"], "columns": list(df.columns),
            "written_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """A written layer; a missing one is an explicit error rather than an empty table."""
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            raise MissingLayer(f"layer not found: {path}") from error
        raise


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a small record table (one row, or a handful) as one JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def new_version(folder: str, name: str = "") -> str:
    """A fresh version folder inside ``folder``, not current before ``mark_current``."""
    return f"{folder}/v={name}{uuid.uuid4().hex[:12]}"


def mark_current(spark: SparkSession, folder: str, version: str) -> None:
    """Make a completely written ``version`` the one that readers of ``folder`` get. Records of
    earlier versions stay, so that a reader always finds one."""
    record = spark.createDataFrame([(version, time.time_ns())], "versao string, ordem bigint")
    record.coalesce(1).write.mode("append").json(f"{folder}/{CURRENT_MARKER}")


def current_version(spark: SparkSession, folder: str) -> str:
    """The version of ``folder`` that was made current last."""
    try:
        marker = spark.read.schema("versao string, ordem bigint").json(f"{folder}/{CURRENT_MARKER}")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error):
            raise MissingLayer(f"no current version in {folder}") from error
        raise
    return marker.agg(F.max_by("versao", "ordem")).first()[0]


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the new version of the table in ``folder`` and return it as stored. ``df``
    may read the version that it replaces."""
    version = new_version(folder)
    write_table(df, version)
    mark_current(df.sparkSession, folder, version)
    return read_layer(df.sparkSession, current_version(df.sparkSession, folder))
