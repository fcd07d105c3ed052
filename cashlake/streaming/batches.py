"""Batch-keyed outputs shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_path(output_dir: str, batch_id: int) -> str:
    return f"{output_dir}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay of the same batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_path(output_dir, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_batches(spark: SparkSession, output_dir: str, before: int | None = None) -> DataFrame | None:
    """All batch outputs (optionally only those of earlier batches), or None when there
    are none yet."""
    if not _exists(spark, output_dir):
        return None
    df = spark.read.parquet(output_dir)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df


def latest_batch(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """The output of the newest batch (for jobs whose every batch writes the full state)."""
    df = read_batches(spark, output_dir)
    if df is None:
        return None
    newest = df.agg(F.max(BATCH_COL)).scalar()
    return df.where(F.col(BATCH_COL) == newest).drop(BATCH_COL)


def newest_finished_batch(spark: SparkSession, output_dir: str, before: int | None = None) -> int | None:
    """The newest batch (optionally of those earlier than ``before``) whose output was written to
    its end, or None."""
    if not _exists(spark, output_dir):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output_dir)
    names = [f.getPath().getName() for f in
             folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    found = sorted((int(n.partition("=")[2]) for n in names if n.startswith(f"{BATCH_COL}=")), reverse=True)
    return next((k for k in found if (before is None or k < before) and _exists(spark, f"{batch_path(output_dir, k)}/_SUCCESS")), None)
