"""The refined ledger to the star schema (Gold): eight dimensions, one fact, checks, and a
run manifest.

The run writes every table into a fresh version folder and writes the manifest last, then
points the layer's ``_current`` marker at that version. Readers that follow the marker
never see a mix of tables from two runs, and a failed run leaves the previous version
current. The dimensions are written first and read back for the fact, so the planner
knows their real sizes when it chooses broadcast or shuffle joins.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlake.operators.dimensions import STAR_DIMENSIONS, build_star_dimensions
from cashlake.operators.facts import FACT_TABLE, build_fact
from cashlake.operators.manifest import freshness_check
from cashlake.operators.quality import null_key_profile, profile_table
from cashlake.session import checkpoint
from cashlake.sources import layers
from cashlake.sources.layers import read_layer, write_json_record, write_layer

log = logging.getLogger(__name__)

GOLD_DIR = "gold/gold_rpa"
BUCKET = "ledger-lake"


class EmptyFact(RuntimeError):
    """The fact would have no rows; nothing is written."""


def run_manifest(stats: DataFrame, as_of: dt.datetime, bucket: str = BUCKET,
                 base_path: str = GOLD_DIR + "/") -> DataFrame:
    """One-row run manifest: processing time, bucket, base path, and row count and columns
    of every dimension and of the fact."""
    entry = F.struct(F.col("num_linhas"), F.col("colunas"))
    return stats.agg(
        F.map_from_entries(F.collect_list(F.when(
            F.col("tabela") != FACT_TABLE, F.struct(F.col("tabela"), entry)))).alias("dimensoes"),
        F.first(F.when(F.col("tabela") == FACT_TABLE, F.struct(
            F.col("tabela").alias("nome"), F.col("num_linhas"), F.col("colunas"))), ignorenulls=True).alias("fato"),
    ).select(
        F.lit(as_of.isoformat(timespec="seconds")).alias("data_processamento"),
        F.lit(bucket).alias("bucket"), F.lit(base_path).alias("caminho_base"),
        "dimensoes", "fato")


def warn_on_stale_inputs(listing: DataFrame | None, as_of: dt.datetime) -> list[str]:
    """Names of refined-ledger versions older than the freshness limit (warns only)."""
    if listing is None:
        return []
    stale = (freshness_check(listing.where(F.col("path").startswith("silver/")), as_of)
             .where("desatualizada").select("tabela", "idade_dias").collect())
    for row in stale:
        log.warning("refined ledger %s is %s days old", row.tabela, row.idade_dias)
    return [row.tabela for row in stale]


def current_version(spark: SparkSession, lake_dir: str) -> str:
    """The folder of the last completed modelling run."""
    return layers.current_version(spark, f"{lake_dir}/{GOLD_DIR}")


def read_gold(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    """The nine tables of the current modelling run."""
    version = current_version(spark, lake_dir)
    return {name: read_layer(spark, f"{version}/{name}")
            for name in (*STAR_DIMENSIONS, FACT_TABLE)}


def silver_to_gold(spark: SparkSession, silver: DataFrame, lake_dir: str, as_of: dt.datetime,
                   listing: DataFrame | None = None) -> DataFrame:
    """Model ``silver`` into the star schema under ``lake_dir`` and return the manifest's
    per-table rows (``tabela, num_linhas, colunas``).

    Fails before writing anything when the fact would be empty; warns (without failing)
    about stale inputs and about fact key columns holding nulls.
    """
    warn_on_stale_inputs(listing, as_of)
    if silver.isEmpty():
        raise EmptyFact("the refined ledger has no rows; no modelled table is written")
    version = layers.new_version(f"{lake_dir}/{GOLD_DIR}", as_of.strftime("%Y%m%d_%H%M%S_"))
    written = [write_layer(df, f"{version}/{name}") for name, df in build_star_dimensions(silver).items()]
    dims = {name: spark.read.parquet(f"{version}/{name}") for name in STAR_DIMENSIONS}
    written.append(write_layer(build_fact(silver, as_of, dims), f"{version}/{FACT_TABLE}"))
    fact = spark.read.parquet(f"{version}/{FACT_TABLE}")
    for row in null_key_profile(fact).where("alerta").collect():
        log.warning("fact column %s has %s null keys (%s%%)", row.coluna, row.nulos, row.percentual)
    # Row counts were observed during the writes; the stats table is built from them.
    stats = spark.createDataFrame(
        [(w["path"].rsplit("/", 1)[-1], w["rows"], w["columns"]) for w in written],
        "tabela string, num_linhas bigint, colunas array<string>")
    write_json_record(run_manifest(stats, as_of), f"{version}/metadata.json")
    layers.mark_current(spark, f"{lake_dir}/{GOLD_DIR}", version)
    return stats


def profile_star_schema(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A profile of every column of the nine tables of the current modelling run, stored as a JSON
    report next to them."""
    profiles = [profile_table(df, name) for name, df in read_gold(spark, lake_dir).items()]
    profile = checkpoint(reduce(DataFrame.unionByName, profiles))
    path = f"{current_version(spark, lake_dir)}/perfil.json"
    write_json_record(profile, path)
    return spark.read.schema(profile.schema).json(path)
