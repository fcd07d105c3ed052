"""Reading the stored input tables of the ledger service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The service's own tables: institutions, the object-store listing, the raw bytes of
# landed CSV exports and of landed workbooks, the stored refined ledger, and monthly accruals.
LEDGER_TABLES = ("portal_sources", "landed_objects", "export_contents", "workbook_contents", "silver_ledger", "accruals")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored Parquet table under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
