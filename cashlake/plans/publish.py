"""Publishing the modelled layer to the catalog, and the end-to-end run."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlake.operators.dimensions import STAR_DIMENSIONS
from cashlake.operators.facts import FACT_TABLE
from cashlake.operators.manifest import GOLD_PREFIX, latest_version_per_table
from cashlake.operators.quality import value_text
from cashlake.sources import releases
from cashlake.sources.catalog import conform_types, ensure_database, publish_table
from cashlake.sources.folders import list_stored_tables

log = logging.getLogger(__name__)

DATABASE = "gold_rpa"
SUFFIX = "_rpa"

# Table descriptions set on the published tables.
DESCRIPTIONS = {
    "dim_instituicao": "Instituições de origem dos lançamentos",
    "dim_tipo_lancamento": "Tipos de lançamento (Entrada, Saída)",
    "dim_categoria": "Categorias e itens de classificação financeira",
    "dim_conta": "Contas bancárias",
    "dim_centro_custo": "Centros de custo",
    "dim_forma_pagamento": "Formas de pagamento",
    "dim_fornecedor": "Fornecedores e pagadores",
    "dim_tempo": "Dimensão de tempo",
    "fato_fluxo_caixa": "Fato de fluxo de caixa: um registro por lançamento",
}

STATUS_SCHEMA = "tabela_destino string, status string, linhas_carregadas bigint"


def publish_layer(spark: SparkSession, tables: dict[str, DataFrame], database: str = DATABASE,
                  write_mode: str = "truncate", on_error: str = "continue") -> DataFrame:
    """Load every table into ``database`` as ``<name>_rpa`` with its description, and
    return one status row per table. With ``on_error='stop'`` the first failure is raised;
    with ``'continue'`` it is reported and the other tables still load."""
    ensure_database(spark, database)
    status = [_load(spark, name, lambda: df, database, write_mode, on_error) for name, df in tables.items()]
    return spark.createDataFrame(status, STATUS_SCHEMA)


def _load(spark: SparkSession, name: str, read: Callable[[], DataFrame], database: str, write_mode: str,
          on_error: str) -> tuple[str, str, int | None]:
    """Load what ``read`` returns as table ``name``; its status row."""
    target = f"{database}.{name}{SUFFIX}"
    try:
        rows = publish_table(spark, conform_types(read()), target, write_mode, "if_needed", DESCRIPTIONS.get(name))
        return target, "loaded", rows
    except Exception as error:
        if on_error == "stop":
            raise
        log.error("loading %s failed: %s", target, error)
        return target, "failed", None


def store_layer(spark: SparkSession, tables: dict[str, DataFrame], database: str = DATABASE) -> str:
    """Store ``tables`` as a release that readers don't see yet; returns its id."""
    return releases.store_release(spark, {f"{name}{SUFFIX}": conform_types(df) for name, df in tables.items()}, database)


def show_release(spark: SparkSession, release: str, names: Iterable[str] = tuple(DESCRIPTIONS), database: str = DATABASE) -> None:
    """Put a stored ``release`` in force, a new one or an earlier one: all tables change in one step."""
    releases.make_current(spark, {f"{name}{SUFFIX}": DESCRIPTIONS.get(name, "") for name in names}, database, release)


def replace_layer(spark: SparkSession, tables: dict[str, DataFrame], database: str = DATABASE) -> None:
    """Replace the published ``tables`` together: all are stored before readers see any of them, so a
    failed write leaves every table as it was."""
    show_release(spark, store_layer(spark, tables, database), tables, database)


def release_report(spark: SparkSession, names: Iterable[str] = tuple(DESCRIPTIONS), database: str = DATABASE) -> DataFrame:
    """Each stored release's tables with their rows, whether the release is in force, and then the
    rows that readers get."""
    targets = [f"{name}{SUFFIX}" for name in names]
    sizes, current = releases.release_sizes(spark, targets, database), releases.current_release(spark, database)
    rows = [(release, f"{database}.{target}", sizes.get((release, target), 0), release == current,
             spark.table(f"{database}.{target}").count() if release == current else None)
            for release in {release for release, _ in sizes} for target in targets]
    return spark.createDataFrame(rows, "publicacao string, tabela_destino string, linhas bigint, vigente boolean, linhas_lidas bigint")


def publish_latest_versions(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Load the newest version of every table stored in ``folder`` into ``database``, replacing what
    was there, and return one status row for each with the version's file name. A table that can't
    be read is reported and the others still load."""
    newest = latest_version_per_table(list_stored_tables(spark, folder, GOLD_PREFIX)).select("tabela", "path").collect()
    if not newest:
        log.warning("no stored table version in %s; nothing is loaded", folder)
    ensure_database(spark, database)
    status = []
    for name, path in newest:
        file = path.removeprefix(GOLD_PREFIX)
        target, state, rows = _load(spark, name, lambda: spark.read.parquet(f"{folder}/{file}"), database, "truncate", "continue")
        status.append((target, file, state, rows))
    return spark.createDataFrame(status, "tabela_destino string, arquivo string, status string, linhas_carregadas bigint")


def preview_dimensions(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """All members of the eight published dimensions, with their attributes as text, by
    dimension and key."""
    members = []
    for name in STAR_DIMENSIONS:
        key, *attributes = (table := spark.table(f"{database}.{name}{SUFFIX}")).columns
        members.append(table.select(F.lit(name).alias("tabela"), F.col(key).alias("chave"),
                                    F.array(*[value_text(table, c) for c in attributes]).alias("valores")))
    return reduce(DataFrame.unionByName, members).orderBy("tabela", "chave")


def resume_from_silver(spark: SparkSession, silver: DataFrame, lake_dir: str, as_of: dt.datetime,
                       database: str = DATABASE) -> DataFrame:
    """Rebuild the modelled layer from a stored refined ledger and publish it in place of
    the last one, without touching raw files; returns the published fact. All nine tables come from this
    run's version folder, so an older, partly written layer cannot leak in."""
    from cashlake.plans.gold import read_gold, silver_to_gold

    silver_to_gold(spark, silver, lake_dir, as_of)
    replace_layer(spark, read_gold(spark, lake_dir), database)
    return spark.table(f"{database}.{FACT_TABLE}{SUFFIX}")
