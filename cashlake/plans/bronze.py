"""Landing raw exports (Bronze): every file stored byte for byte under its source folder,
with lineage tags, in a raw-layer table partitioned by source."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlake.functions.paths import last_segment
from cashlake.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

ORIGIN = "extracao_portal"
LAYER = "bronze"
RAW_DIR = "bronze"
#: Single files that may fail to land before the whole landing counts as failed.
MOST_REFUSED = 100


def land_raw_files(spark: SparkSession, listing: DataFrame, contents: DataFrame, lake_dir: str,
                   uploaded_at: dt.datetime) -> DataFrame:
    """Store every export's bytes unchanged under ``lake_dir/bronze/source=<folder>`` and
    report one row per file. ``landed`` is confirmed by reading the stored bytes back and
    comparing them with the SHA-256 and size taken on the way in. A file without a source folder
    or a name in its path has no place there: it is set aside, in the partition without a
    source, and reported ``failed``, as is one without content. So is one that can't be read or
    written, without size and digest; the others still land."""
    places = listing.select(
        "object_id", F.nullif(F.split_part(F.col("path"), F.lit("/"), F.lit(2)), F.lit("")).alias("pasta"),
        last_segment(F.col("path")).alias("_name"), F.col("tags.instituicao").alias("instituicao"))
    # A listing of usual length is sent to the files, so that their bytes aren't shuffled.
    places = contents.select("object_id").join(broadcast_if_small(places), "object_id", "left").select(
        "object_id", "pasta", F.concat(F.lit("bronze/"), F.col("pasta"), F.lit("/"), F.col("_name")).alias("landed_path"),
        "instituicao", F.lit(ORIGIN).alias("origem"), F.lit(LAYER).alias("camada")).distinct()
    files = contents.select("object_id", "content").join(broadcast_if_small(places), "object_id", "left").withColumns({
        "size_bytes": F.length("content").cast("bigint"),
        "content_sha256": F.sha2(F.col("content"), 256),
        "data_upload": F.lit(uploaded_at).cast("timestamp_ntz"),
        "source": F.when(F.col("landed_path").isNotNull(), F.col("pasta")),
    })
    target = f"{lake_dir}/{RAW_DIR}"
    refused = _write_all_that_can(files, target)
    intact = (F.sha2(F.col("content"), 256) == F.col("content_sha256")) & (F.length("content") == F.col("size_bytes"))
    stored = spark.read.schema(files.schema).parquet(target).select(
        "object_id", F.col("pasta").alias("source"), "landed_path", "size_bytes", "content_sha256", "instituicao",
        "origem", "camada",
        F.when(F.col("landed_path").isNotNull() & intact, F.lit("landed")).otherwise(F.lit("failed")).alias("status"))
    if not refused:
        return stored
    failed = places.where(F.col("object_id").isin(refused)).select(
        "object_id", F.col("pasta").alias("source"), "landed_path", F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("string").alias("content_sha256"), "instituicao", "origem", "camada", F.lit("failed").alias("status"))
    return stored.unionByName(failed)


def _write_all_that_can(files: DataFrame, target: str) -> list[int]:
    """Write ``files`` to ``target``, partitioned by source, and return the ids of those that made a
    write fail. All are tried in one job. Of a job that fails nothing stays, and its files are tried
    again in two halves, down to single files: one bad file costs about as many more jobs as it
    takes halvings to single it out. More than ``MOST_REFUSED`` mean that the store itself fails."""
    refused, mode, groups = [], "overwrite", [(0, 0)]
    while groups:
        halvings, own = groups.pop()
        chosen = F.pmod(F.xxhash64("object_id"), F.lit(1 << halvings)) == own
        try:
            files.where(chosen).write.mode(mode).partitionBy("source").parquet(target)
        except Exception as error:
            ids = [r[0] for r in files.select("object_id").where(chosen).distinct().limit(2).collect()]
            if not ids or len(refused) == MOST_REFUSED:
                raise
            if len(ids) == 1:
                log.error("export %s did not land: %s", ids[0], error)
                refused += ids
            else:
                groups += [(halvings + 1, own), (halvings + 1, own + (1 << halvings))]
        mode = "append"
    return refused


def raw_contents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed bytes read back from the raw layer, as ``object_id, content``."""
    return spark.read.parquet(f"{lake_dir}/{RAW_DIR}").where("source is not null").select("object_id", "content")
