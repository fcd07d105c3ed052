"""Publishing tables to the Spark catalog.

A load has a write mode and a create mode:

* ``append`` (the default, and what any unknown mode means) adds rows; columns the
  table lacks are added to it first and columns the load lacks arrive as nulls;
* ``truncate`` replaces the rows (and the schema, so new columns appear);
* ``empty`` loads only into a table without rows and fails otherwise;
* ``if_needed`` creates a missing table, ``never`` fails on a missing table.

New tables are created at a fresh location under the catalog root, so a rerun never
collides with files an earlier session left behind. Every load reads back the row count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashlake.session import ensure_checkpoint_dir

WRITE_MODES = ("append", "truncate", "empty")
CREATE_MODES = ("if_needed", "never")
#: Table properties that name loads: done, or the table's rows before them.
LOAD_PROPERTY = "cashlake.load."
DONE = "done"


class PublishError(RuntimeError):
    """A load was refused; the table is unchanged."""


class TableMissing(PublishError):
    pass


class TableNotEmpty(PublishError):
    pass


def conform_types(df: DataFrame) -> DataFrame:
    """Narrow ``df`` to the warehouse's types: 64-bit integers, doubles, booleans,
    timestamps and text. Dates become timestamps at midnight; decimals become their plain
    text ('-1234.56'); nested values become JSON text; anything else becomes text."""
    columns = []
    for field in df.schema.fields:
        c, t = F.col(field.name), field.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            c = c.cast("bigint")
        elif isinstance(t, (T.FloatType, T.DoubleType)):
            c = c.cast("double")
        elif isinstance(t, (T.BooleanType, T.TimestampType, T.TimestampNTZType, T.StringType)):
            pass
        elif isinstance(t, T.DateType):
            c = c.cast("timestamp_ntz")
        elif isinstance(t, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(t, T.BinaryType):
            c = F.base64(c)
        else:
            c = c.cast("string")
        columns.append(c.alias(field.name))
    return df.select(*columns)


def catalog_root(spark: SparkSession) -> str:
    return f"{ensure_checkpoint_dir(spark)}/catalog"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def is_view(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(table).tableType == "VIEW"


def set_description(spark: SparkSession, table: str, description: str) -> None:
    text = description.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{text}')")


def evolve_schema(spark: SparkSession, table: str, schema: T.StructType) -> list[str]:
    """Add to ``table`` the columns of ``schema`` it lacks (nullable, at the end); returns
    their names. Catalog columns of file-based tables are always nullable, so there is no
    required column left to relax."""
    existing = {f.name for f in spark.table(table).schema.fields}
    added = [f for f in schema.fields if f.name not in existing]
    if added:
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    return [f.name for f in added]


def _aligned(df: DataFrame, target: T.StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields])


def store_aside(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write ``df`` as coming contents of catalog ``table``, which stays as it is; returns the
    location for ``switch_table``."""
    location = f"{catalog_root(spark)}/{table.replace('.', '/')}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(location)
    return location


def switch_table(spark: SparkSession, table: str, location: str) -> None:
    """Let ``table`` have the contents stored at ``location``. No data moves, only the catalog
    changes; earlier contents stay where they were."""
    def shape(df: DataFrame) -> list[tuple]:
        return [(f.name, f.dataType) for f in df.schema.fields]

    if spark.catalog.tableExists(table):
        if is_view(spark, table):
            spark.sql(f"DROP VIEW {table}")
        elif shape(spark.table(table)) == shape(spark.read.parquet(location)):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        else:
            spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=location, source="parquet")


def _note_load(spark: SparkSession, table: str, load_id: str, state: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LOAD_PROPERTY}{load_id}' = '{state}')")


def _begin_load(spark: SparkSession, table: str, load_id: str) -> bool:
    """Whether the rows of this load are still to be added. Before they are, the table notes how many
    rows it has: if a repeated load finds more, they came in before the stop."""
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    state = properties.get(f"{LOAD_PROPERTY}{load_id}")
    if state == DONE:
        return False
    spark.catalog.refreshTable(table)
    rows = spark.table(table).count()
    if state is not None:
        return rows == int(state)
    _note_load(spark, table, load_id, str(rows))
    return True


def publish_table(spark: SparkSession, df: DataFrame, table: str, write_mode: str = "append",
                  create_mode: str = "if_needed", description: str | None = None, load_id: str | None = None) -> int:
    """Load ``df`` into catalog ``table`` and return the row count read back.

    A load with a ``load_id`` (letters, digits, ``-`` and ``_``) adds its rows once, however often it
    is repeated, also after a stop in its middle. The table keeps the ids of such loads. This needs
    one writer at a time, as a table in files does anyway."""
    if write_mode not in WRITE_MODES:
        write_mode = "append"
    exists = spark.catalog.tableExists(table)
    if not exists and create_mode == "never":
        raise TableMissing(f"{table} does not exist and the create mode is 'never'")
    if not exists or write_mode == "truncate":
        switch_table(spark, table, store_aside(spark, df, table))
    else:
        if is_view(spark, table):
            raise PublishError(f"{table} is part of a release; rows can only be added to tables of their own")
        if write_mode == "empty" and not spark.table(table).isEmpty():
            raise TableNotEmpty(f"{table} has rows and the write mode is 'empty'")
        evolve_schema(spark, table, df.schema)
        target = spark.table(table).schema
        if load_id is None or _begin_load(spark, table, load_id):
            _aligned(df, target).write.insertInto(table)
    if description:
        set_description(spark, table, description)
    spark.catalog.refreshTable(table)
    rows = spark.table(table).count()
    if load_id is not None:
        _note_load(spark, table, load_id, DONE)
    return rows
