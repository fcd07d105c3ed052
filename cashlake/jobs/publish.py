"""Jobs that publish the modelled tables to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashlake.jobs.ledger import AS_OF, silver
from cashlake.operators.dimensions import build_dimension
from cashlake.operators.facts import build_fact
from cashlake.plans import gold, publish
from cashlake.sources.catalog import PublishError, conform_types, ensure_database, publish_table
from cashlake.session import new_work_dir


def conform_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact narrowed to the warehouse's types."""
    return conform_types(build_fact(silver(spark, tables_dir), AS_OF))


def _scratch_table(spark: SparkSession, name: str) -> str:
    database = "cashlake_scratch"
    ensure_database(spark, database)
    return f"{database}.{name}_{new_work_dir(spark, 't').rsplit('-', 1)[-1]}"


def publish_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write and create mode in turn on a new table: create-never fails, truncate
    creates, append adds, an unknown mode appends, only-if-empty fails. Returns the table."""
    dim = build_dimension(silver(spark, tables_dir), "dim_forma_pagamento")
    table = _scratch_table(spark, "dim_forma_pagamento")
    steps = [("append", "never"), ("truncate", "if_needed"), ("append", "if_needed"),
             ("upsert", "if_needed"), ("empty", "if_needed")]
    for write_mode, create_mode in steps:
        try:
            publish_table(spark, dim, table, write_mode, create_mode)
        except PublishError:
            pass
    return spark.table(table)


def evolve_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An older table without two columns, appended with the full fact: the columns are
    added and the earlier rows read them as null."""
    fact = build_fact(silver(spark, tables_dir), AS_OF)
    table = _scratch_table(spark, "fato_evolucao")
    publish_table(spark, fact.drop("numero_documento", "data_hora_coleta"), table, "truncate")
    publish_table(spark, fact, table, "append")
    return spark.table(table)


def publish_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model the stored ledger and publish the nine tables; one status row per table."""
    lake = new_work_dir(spark, "lake")
    gold.silver_to_gold(spark, silver(spark, tables_dir), lake, AS_OF)
    return publish.publish_layer(spark, gold.read_gold(spark, lake))


def preview_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of the eight dimensions, read back from the catalog after publishing."""
    publish_layer_job(spark, tables_dir)
    return publish.preview_dimensions(spark)


def resume_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the modelled layer from the stored refined ledger; the
    published fact as read back."""
    return publish.resume_from_silver(spark, silver(spark, tables_dir), new_work_dir(spark, "lake"), AS_OF)
