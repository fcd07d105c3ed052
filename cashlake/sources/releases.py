"""Tables that are published together and change in one step.

Every release is stored whole, as a partition of each table's store. The published names are views
that show the partition named by one pointer, a small table. A new release, or an old one that is put
back in force, takes one row in the pointer, so readers never see tables of two releases.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlake.sources.catalog import catalog_root, ensure_database, evolve_schema, is_view

POINTER = "publicacao_vigente"
STORE_SUFFIX = "_publicacoes"
RELEASE = "publicacao"
COLUMNS_PROPERTY = "cashlake.columns."


def store_release(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> str:
    """Store ``tables`` (by published name) as a new release and return its id. Readers don't see it
    before ``make_current``."""
    ensure_database(spark, database)
    release = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        own = json.dumps(df.columns).replace("\\", "\\\\").replace("'", "\\'")
        store, df = f"{database}.{name}{STORE_SUFFIX}", df.withColumn(RELEASE, F.lit(release))
        if spark.catalog.tableExists(store):
            evolve_schema(spark, store, df.schema)
            columns = spark.table(store).schema.fields
            df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
            df.write.insertInto(store)
        else:
            location = f"{catalog_root(spark)}/{database}/{name}{STORE_SUFFIX}-{release}"
            df.write.partitionBy(RELEASE).option("path", location).saveAsTable(store)
        # The store has the columns of all releases; this one shows its own.
        spark.sql(f"ALTER TABLE {store} SET TBLPROPERTIES ('{COLUMNS_PROPERTY}{release}' = '{own}')")
    return release


def make_current(spark: SparkSession, tables: dict[str, str], database: str, release: str) -> None:
    """Let all published ``tables`` (names and descriptions) show ``release``.

    Views are made for names that have none yet, or whose columns are new. Only then, when plain
    tables of these names are replaced for the first time, does it take more than one step."""
    record = spark.createDataFrame([(release, time.time_ns())], f"{RELEASE} string, ordem bigint")
    pointer = f"{database}.{POINTER}"
    if spark.catalog.tableExists(pointer):
        record.write.insertInto(pointer)
    else:
        record.write.option("path", f"{catalog_root(spark)}/{database}/{POINTER}-{release}").saveAsTable(pointer)
    for name, description in tables.items():
        view, store = f"{database}.{name}", f"{database}.{name}{STORE_SUFFIX}"
        columns = json.loads(spark.sql(f"SHOW TBLPROPERTIES {store} ('{COLUMNS_PROPERTY}{release}')").first()["value"])
        if spark.catalog.tableExists(view):
            if is_view(spark, view) and spark.table(view).columns == columns:
                continue
            if not is_view(spark, view):
                spark.sql(f"DROP TABLE {view}")
        text = description.replace("'", "\\'")
        spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{text}' AS SELECT {', '.join(f'`{c}`' for c in columns)} FROM {store} "
                  f"WHERE {RELEASE} = (SELECT max_by({RELEASE}, ordem) FROM {pointer})")


def current_release(spark: SparkSession, database: str) -> str:
    return spark.table(f"{database}.{POINTER}").agg(F.max_by(RELEASE, "ordem")).first()[0]


def release_sizes(spark: SparkSession, names: list[str], database: str) -> dict[tuple[str, str], int]:
    """The rows that each stored release has of each published table; none for an empty one."""
    return {(r[0], name): r[1] for name in names
            for r in spark.table(f"{database}.{name}{STORE_SUFFIX}").groupBy(RELEASE).count().collect()}
