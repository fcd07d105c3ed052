"""Streaming jobs fed with the stored tables cut into ordered files, stopped and
restarted from their checkpoints; each ends equal to its batch counterpart."""

from __future__ import annotations

import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cashlake.jobs import ledger
from cashlake.jobs.ledger import AS_OF
from cashlake.streaming import ledger as ledger_streams
from cashlake.streaming.batches import newest_finished_batch
from ledger_tables import SMALL


def write_in_order(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one file at a time."""
    ordered = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def run_twice(spark, table, order_col, tmp_path, start):
    inbox, checkpoint = str(tmp_path / "inbox"), str(tmp_path / "checkpoint")
    middle = table.orderBy(order_col).select(order_col).collect()[table.count() // 2][0]
    first = table.where(F.col(order_col) <= F.lit(middle))
    write_in_order(first, order_col, inbox, 2)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    start(stream, checkpoint).awaitTermination()
    second = table.join(first.select(order_col), order_col, "left_anti")
    write_in_order(second, order_col, inbox, 2)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    start(stream, checkpoint).awaitTermination()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fact_append_with_restart_equals_batch_fact(spark, tmp_path):
    table = spark.read.parquet(f"{SMALL}/silver_ledger.parquet")
    dims, fact = str(tmp_path / "dims"), str(tmp_path / "fact")
    run_twice(spark, table, "row_ord", tmp_path,
              lambda s, c: ledger_streams.start_fact_append(s, c, dims, fact, AS_OF))
    want = ledger.build_fact(spark, SMALL)
    assert rows(ledger_streams.fact_table(spark, fact).select(*want.columns)) == rows(want)
    supplier_dim = ledger.dim_fornecedor(spark, SMALL)
    got_dim = ledger_streams.dimension_table(spark, dims, "dim_fornecedor")
    assert rows(got_dim.select(*supplier_dim.columns)) == rows(supplier_dim)


@pytest.mark.parametrize("merge_every", [100, 3])
def test_daily_net_flow_with_restart(spark, tmp_path, merge_every):
    from cashlake.operators.reports import cash_entries

    table = spark.read.parquet(f"{SMALL}/silver_ledger.parquet")
    out = str(tmp_path / "out")
    run_twice(spark, table, "row_ord", tmp_path,
              lambda s, c: ledger_streams.start_daily_net_flow(s, c, out, merge_every=merge_every))
    want = (cash_entries(table).groupBy("instituicao", "dia")
            .agg(F.sum("entrada").alias("e"), F.sum("saida").alias("s"), F.count(F.lit(1)).alias("n")))
    got = ledger_streams.daily_net_flow(spark, out).select("instituicao", "dia", "entradas", "saidas", "lancamentos")
    assert rows(got) == rows(want)
    merged = newest_finished_batch(spark, f"{out}/merged")
    assert merged == (2 if merge_every == 3 else None)
    if merged:  # what was merged isn't read again, and a merge that was cut short doesn't count
        shutil.rmtree(f"{out}/changes/batch_id=0")
        (tmp_path / "out/merged/batch_id=3").mkdir()
        assert rows(ledger_streams.daily_net_flow(spark, out).select(*got.columns)) == rows(want)
