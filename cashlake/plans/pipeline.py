"""The end-to-end run: landing, refining, modelling and publishing in one session, able to
start at a later layer from what an earlier run stored in the same lake folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from cashlake.operators.facts import FACT_TABLE
from cashlake.plans import bronze, gold, publish, silver

LOG = logging.getLogger(__name__)
LAYERS = ("bronze", "silver", "gold", "publish")
REPORT_SCHEMA = "camada string, linhas bigint, status string"


def run_pipeline(spark: SparkSession, listing: DataFrame, sources: DataFrame, contents: DataFrame,
                 lake_dir: str, as_of: dt.datetime, start_layer: str = "bronze") -> DataFrame:
    """Run the layers from ``start_layer`` on; one row per layer that ran with the rows it
    produced. The first failure stops the run, is logged, and is reported as ``failed``."""
    if start_layer not in LAYERS:
        raise ValueError(f"start_layer must be one of {LAYERS}")
    report = []
    for layer in LAYERS[LAYERS.index(start_layer):]:
        try:
            if layer == "bronze":
                landed = bronze.land_raw_files(spark, listing, contents, lake_dir, as_of)
                rows = landed.where("status = 'landed'").count()
            elif layer == "silver":
                paths = silver.bronze_to_silver(spark, listing, sources, bronze.raw_contents(spark, lake_dir), lake_dir)
                rows = spark.read.parquet(paths["silver"]).count()
            elif layer == "gold":
                ledger = silver.read_silver(spark, lake_dir)
                stats = gold.silver_to_gold(spark, ledger, lake_dir, as_of, listing)
                rows = stats.where(f"tabela = '{FACT_TABLE}'").first().num_linhas
            else:
                publish.publish_layer(spark, gold.read_gold(spark, lake_dir), on_error="stop")
                rows = spark.table(f"{publish.DATABASE}.{FACT_TABLE}{publish.SUFFIX}").count()
            report.append((layer, int(rows), "ok"))
        except Exception:
            LOG.exception("The %s layer failed", layer)
            report.append((layer, None, "failed"))
            break
    return spark.createDataFrame(report, REPORT_SCHEMA)
