"""Object-store listing operators: which exports exist, which one each source uses, which
versions of the modelled tables are current, and how old they are.

A listing is any DataFrame with ``path``, ``size_bytes``, ``created_at`` and
``updated_at`` (plus ``object_id``); the stored ``landed_objects`` table is one. Newest
first always breaks ties on the smaller path, so selections are repeatable. Per-source
top-k uses a ranking window whose limit Spark applies before the shuffle, so a source
with a third of all files is cut down map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashlake.functions.parsing import day_difference_floor
from cashlake.functions.paths import (
    BRONZE_FILE_PATTERN,
    file_stem,
    table_name_from_stem,
    timestamp_from_stem,
)
from cashlake.functions.text import source_folder
from cashlake.operators.keys import dense_keys

FILE_TIME = "data_arquivo"
GOLD_PREFIX = "gold/gold_rpa/"
SILVER_PREFIX = "silver/fluxo_caixa_rpa/"
STALE_AFTER_DAYS = 7


def file_time() -> Column:
    """The time a file counts with: created, else last updated."""
    return F.coalesce(F.col("created_at"), F.col("updated_at"))


def bronze_files(listing: DataFrame) -> DataFrame:
    """Files directly inside a source folder of the raw layer, with ``source`` and ``nome``."""
    return (listing.where(F.col("path").rlike(BRONZE_FILE_PATTERN))
            .withColumn("source", F.regexp_extract("path", BRONZE_FILE_PATTERN, 1))
            .withColumn("nome", F.regexp_extract("path", BRONZE_FILE_PATTERN, 2)))


def filter_valid_files(listing: DataFrame, prefix: str = "bronze/", suffix: str = ".csv",
                       require_size: bool = True) -> DataFrame:
    """Entries under ``prefix`` ending in ``suffix`` (both case-sensitive), non-empty when
    ``require_size``."""
    keep = F.col("path").startswith(prefix) & F.col("path").endswith(suffix)
    if require_size:
        keep = keep & (F.col("size_bytes") > 0)
    return listing.where(keep)


def valid_exports(listing: DataFrame) -> DataFrame:
    """Usable CSV exports: ``bronze/<source>/<name>.csv`` with bytes, with their file time."""
    return (bronze_files(listing)
            .where(F.col("nome").endswith(".csv") & (F.col("size_bytes") > 0))
            .withColumn(FILE_TIME, file_time()))


def newest_first(partition: str | Sequence[str], time_col: str = FILE_TIME) -> Window:
    parts = [partition] if isinstance(partition, str) else list(partition)
    return Window.partitionBy(*parts).orderBy(F.col(time_col).desc(), F.col("path").asc())


def rank_exports(exports: DataFrame) -> DataFrame:
    """Position of each export within its source, newest first (ties to the smaller path)."""
    return exports.withColumn("posicao", F.row_number().over(newest_first("source")).cast("bigint"))


def latest_file_per_source(listing: DataFrame) -> DataFrame:
    """Each source's newest valid export: the one the refining step reads."""
    return (rank_exports(valid_exports(listing)).where(F.col("posicao") == 1)
            .select("source", "object_id", "path", FILE_TIME, "size_bytes"))


def recent_files(listing: DataFrame, k: int = 3) -> DataFrame:
    """Each source's ``k`` newest valid exports, the selected marker, and how many older
    exports were left out."""
    exports = valid_exports(listing)
    totals = exports.groupBy("source").agg(F.count(F.lit(1)).alias("_total"))
    ranked = rank_exports(exports).join(totals, "source")
    return (ranked.where(F.col("posicao") <= k)
            .select("source", "posicao", "path", FILE_TIME,
                    (F.col("posicao") == 1).alias("selecionado"),
                    F.greatest(F.col("_total") - k, F.lit(0)).cast("bigint").alias("omitidos")))


def superseded_files(listing: DataFrame) -> DataFrame:
    """Valid exports that lost to a newer export of the same source."""
    exports = valid_exports(listing)
    chosen = latest_file_per_source(listing).select("path")
    return (exports.join(chosen, "path", "left_anti")
            .select("source", "object_id", "path", FILE_TIME))


def file_inventory(listing: DataFrame) -> DataFrame:
    """Every raw-layer file per source, newest first, with size in bytes and MiB and
    which time was used."""
    files = bronze_files(listing).withColumns({
        FILE_TIME: file_time(),
        "fonte_data": F.when(F.col("created_at").isNotNull(), F.lit("created")).otherwise(F.lit("updated")),
        "tamanho_mb": F.col("size_bytes") / F.lit(1048576.0),
    })
    # Numbered in ranges, so that a source with very many files isn't sorted in one task.
    age = F.timestamp_diff("MICROSECOND", F.col(FILE_TIME), F.lit("9999-12-31").cast("timestamp_ntz"))
    files = files.withColumn("_age", F.coalesce(age, F.lit(2**63 - 1)))
    return (dense_keys(files, "_age", "posicao", ["path"], group_cols=["source"])
            .select("source", "nome", "path", "size_bytes", "tamanho_mb", "content_type",
                    FILE_TIME, "fonte_data", "posicao"))


def sources_with_folders(sources: DataFrame) -> DataFrame:
    """Institutions with the raw-layer folder their exports land in."""
    return sources.withColumn("pasta", source_folder(F.col("folder"), F.col("institution")))


def source_file_stats(listing: DataFrame, sources: DataFrame) -> DataFrame:
    """Per institution: valid export count and the selected export, with a flag for
    institutions without files, plus one total row."""
    exports = valid_exports(listing)
    counts = exports.groupBy("source").agg(F.count(F.lit(1)).alias("arquivos"))
    chosen = latest_file_per_source(listing)
    per_source = (sources_with_folders(sources)
                  .join(counts, F.col("pasta") == counts["source"], "left").drop("source")
                  .join(chosen, F.col("pasta") == chosen["source"], "left")
                  .select(F.col("institution").alias("instituicao"),
                          F.col("pasta").alias("folder"),
                          F.coalesce(F.col("arquivos"), F.lit(0)).cast("bigint").alias("arquivos"),
                          F.col("path").alias("arquivo_selecionado"),
                          F.col(FILE_TIME).alias("data_selecionado"),
                          F.col("size_bytes").alias("tamanho_selecionado")))
    per_source = per_source.withColumn("sem_arquivo", F.col("arquivos") == 0)
    total = per_source.agg(F.sum("arquivos").cast("bigint").alias("arquivos")).select(
        F.lit(None).cast("string").alias("instituicao"), F.lit(None).cast("string").alias("folder"),
        F.coalesce(F.col("arquivos"), F.lit(0)).cast("bigint").alias("arquivos"),
        F.lit(None).cast("string").alias("arquivo_selecionado"),
        F.lit(None).cast("timestamp_ntz").alias("data_selecionado"),
        F.lit(None).cast("bigint").alias("tamanho_selecionado"),
        F.lit(None).cast("boolean").alias("sem_arquivo"))
    return per_source.unionByName(total)


def stale_sources(listing: DataFrame, sources: DataFrame, as_of: dt.datetime,
                  max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Institutions whose newest valid export is more than ``max_age_days`` whole days
    old at ``as_of``, or missing."""
    chosen = latest_file_per_source(listing)
    aged = (sources_with_folders(sources)
            .join(chosen, F.col("pasta") == chosen["source"], "left")
            .select("source_id", "institution", F.col(FILE_TIME).alias("ultima_exportacao"))
            .withColumn("idade_dias", day_difference_floor(F.col("ultima_exportacao"),
                                                           F.lit(as_of).cast("timestamp_ntz"))))
    return aged.where(F.col("ultima_exportacao").isNull() | (F.col("idade_dias") > max_age_days))


def layer_file_names(listing: DataFrame) -> DataFrame:
    """Modelled and refined layer files with their logical table name and name time."""
    stem = file_stem(F.col("path"))
    return (listing.where(F.col("path").startswith("gold/") | F.col("path").startswith("silver/"))
            .select("path", stem.alias("stem"))
            .withColumn("tabela", table_name_from_stem(F.col("stem")))
            .withColumn("ts_nome", timestamp_from_stem(F.col("stem"))))


def table_versions(listing: DataFrame, prefixes: Sequence[str] = (GOLD_PREFIX,)) -> DataFrame:
    """Non-empty Parquet files under ``prefixes`` with their logical table and time: the
    time written in the name, else created, else updated, and which one was used."""
    under = F.lit(False)
    for prefix in prefixes:
        under = under | F.col("path").startswith(prefix)
    stem = file_stem(F.col("path"))
    files = (listing.where(under & F.col("path").endswith(".parquet") & (F.col("size_bytes") > 0))
             .withColumn("tabela", table_name_from_stem(stem))
             .withColumn("ts_nome", timestamp_from_stem(stem)))
    return files.withColumns({
        FILE_TIME: F.coalesce("ts_nome", "created_at", "updated_at"),
        "fonte": F.when(F.col("ts_nome").isNotNull(), F.lit("nome"))
                  .when(F.col("created_at").isNotNull(), F.lit("criacao"))
                  .otherwise(F.lit("atualizacao")),
    })


def latest_version_per_table(listing: DataFrame) -> DataFrame:
    """The newest file of each logical modelled table, ranked newest first."""
    versions = table_versions(listing, (GOLD_PREFIX,))
    newest = (versions.withColumn("_n", F.row_number().over(newest_first("tabela")))
              .where(F.col("_n") == 1))
    # File names can make many logical tables, so they are ranked in ranges, not in one task.
    age = F.timestamp_diff("MICROSECOND", F.col(FILE_TIME), F.lit("2100-01-01").cast("timestamp_ntz"))
    ranked = dense_keys(newest.withColumn("_age", age), "_age", "posicao", tie_breakers=["tabela"])
    return ranked.select("tabela", "path", FILE_TIME, "fonte", "posicao")


def freshness_check(listing: DataFrame, as_of: dt.datetime,
                    max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Age in whole days (rounded down) of each modelled and refined table's newest
    version at ``as_of``, flagged when older than ``max_age_days``."""
    versions = table_versions(listing, (GOLD_PREFIX, SILVER_PREFIX))
    newest = versions.groupBy("tabela").agg(F.max(FILE_TIME).alias("ultima_versao"))
    age = day_difference_floor(F.col("ultima_versao"), F.lit(as_of).cast("timestamp_ntz"))
    return newest.select("tabela", "ultima_versao", age.alias("idade_dias"),
                         (age > max_age_days).alias("desatualizada"))


FINISHED_SUFFIXES = (".xlsx", ".xls", ".csv", ".zip")
PARTIAL_SUFFIXES = (".crdownload", ".tmp")


def listing_at(listing: DataFrame, t: dt.datetime) -> DataFrame:
    """The raw-layer files that existed at time ``t``."""
    return bronze_files(listing).where(file_time() <= F.lit(t).cast("timestamp_ntz"))


def new_files(listing: DataFrame, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Files that appeared between the listings at ``t0`` and ``t1``, without partial
    downloads; per source, finished spreadsheet or CSV files win when any is present."""
    before = listing_at(listing, t0).select("path")
    appeared = listing_at(listing, t1).join(before, "path", "left_anti")
    partial = F.lit(False)
    for suffix in PARTIAL_SUFFIXES:
        partial = partial | F.col("nome").endswith(suffix)
    finished = F.lit(False)
    for suffix in FINISHED_SUFFIXES:
        finished = finished | F.col("nome").endswith(suffix)
    candidates = appeared.where(~partial).withColumn("_finished", finished)
    preference = candidates.groupBy("source").agg(F.max("_finished").alias("_any_finished"))
    candidates = candidates.join(preference, "source")
    return (candidates.where(F.col("_finished") | ~F.col("_any_finished"))
            .select("source", "path", file_time().alias(FILE_TIME)))
