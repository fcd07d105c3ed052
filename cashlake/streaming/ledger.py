"""Streaming jobs over refined-ledger rows arriving in ``row_ord`` order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cashlake.functions.parsing import parse_entry_date
from cashlake.operators.dimensions import (
    LABEL_DIMENSIONS,
    ORDER_COL,
    STAR_DIMENSIONS,
    build_category_dimension,
    build_time_dimension,
)
from cashlake.operators.facts import build_fact
from cashlake.operators.keys import dense_keys, first_appearance
from cashlake.operators.reports import TOTAL_TYPE, cash_entries
from cashlake.streaming.batches import BATCH_COL, batch_path, newest_finished_batch, read_batches, write_batch

DIMENSION_KEYS = {
    "dim_instituicao": "sk_instituicao", "dim_tipo_lancamento": "sk_tipo_lancamento",
    "dim_categoria": "sk_categoria", "dim_conta": "sk_conta", "dim_centro_custo": "sk_centro_custo",
    "dim_forma_pagamento": "sk_forma_pagamento", "dim_fornecedor": "sk_fornecedor", "dim_tempo": "sk_tempo",
}


def _new_members(batch: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """Members of dimension ``name`` in ``batch`` with their first position, and the
    member's identifying columns."""
    if name == "dim_categoria":
        members = build_category_dimension(batch).drop("sk_categoria")
        firsts = first_appearance(batch, F.coalesce(F.nullif(F.col("codigo_item"), F.lit("")), F.lit("NAO_ALOCADO")),
                                  "codigo_item", ORDER_COL)
        return members.join(firsts, "codigo_item"), ["codigo_item"]
    if name == "dim_tempo":
        members = build_time_dimension(batch).drop("sk_tempo")
        firsts = (batch.select(parse_entry_date("data_texto").alias("data"), ORDER_COL)
                  .where(F.col("data").isNotNull()).groupBy("data").agg(F.min(ORDER_COL).alias(ORDER_COL)))
        return members.join(firsts, "data"), ["data"]
    spec = LABEL_DIMENSIONS[name]
    return first_appearance(batch, spec.member(), spec.label, ORDER_COL), [spec.label]


def append_fact_batch(spark: SparkSession, batch: DataFrame, batch_id: int, dims_dir: str,
                      fact_dir: str, as_of: dt.datetime) -> None:
    """Give this batch's new dimension members the next keys, store them, and append the
    batch's fact rows. Only earlier batches' members count as existing, so a replayed
    batch recomputes the same keys and overwrites its own output."""
    batch = batch.persist()
    try:
        _append_fact_batch(spark, batch, batch_id, dims_dir, fact_dir, as_of)
    finally:
        batch.unpersist()


def _append_fact_batch(spark: SparkSession, batch: DataFrame, batch_id: int, dims_dir: str,
                       fact_dir: str, as_of: dt.datetime) -> None:
    dims = {}
    for name in STAR_DIMENSIONS:
        key = DIMENSION_KEYS[name]
        members, ident = _new_members(batch, name)
        existing = read_batches(spark, f"{dims_dir}/{name}", before=batch_id)
        offset = 0
        if existing is not None:
            members = members.join(existing.select(*ident), ident, "left_anti")
            offset = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        keyed = dense_keys(members, ORDER_COL, key).withColumn(key, F.col(key) + F.lit(offset))
        columns = [key] + [c for c in members.columns if c != ORDER_COL]
        write_batch(keyed.select(*columns), f"{dims_dir}/{name}", batch_id)
        dims[name] = read_batches(spark, f"{dims_dir}/{name}").where(F.col(BATCH_COL) <= batch_id).drop(BATCH_COL)
    write_batch(build_fact(batch, as_of, dims), fact_dir, batch_id)


def start_fact_append(ledger_stream: DataFrame, checkpoint_dir: str, dims_dir: str, fact_dir: str,
                      as_of: dt.datetime, available_now: bool = True) -> StreamingQuery:
    """Append arriving ledger rows to the fact, assigning keys to new members as they
    first appear."""
    spark = ledger_stream.sparkSession
    return (ledger_stream.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, batch_id: append_fact_batch(spark, df, batch_id, dims_dir, fact_dir, as_of))
            .trigger(availableNow=available_now).start())


def daily_net_flow_state(ledger_stream: DataFrame) -> DataFrame:
    """Per institution and entry day: inflows, outflows, net and entries. No watermark:
    back-dated rows still update their day."""
    return (cash_entries(ledger_stream).groupBy("instituicao", "dia")
            .agg(F.sum("entrada").cast(TOTAL_TYPE).alias("entradas"),
                 F.sum("saida").cast(TOTAL_TYPE).alias("saidas"),
                 F.count(F.lit(1)).cast("bigint").alias("lancamentos"))
            .select("instituicao", "dia", "entradas", "saidas",
                    (F.col("entradas") - F.col("saidas")).cast(TOTAL_TYPE).alias("liquido"), "lancamentos"))


def daily_net_flow(spark: SparkSession, output_dir: str, before: int | None = None) -> DataFrame:
    """The current totals of every day: of each, those of the last batch that changed it. Only what
    was stored since all totals were last merged (optionally before a batch) is read."""
    totals = ["entradas", "saidas", "liquido", "lancamentos"]
    stored = spark.read.parquet(f"{output_dir}/changes")
    merged = newest_finished_batch(spark, f"{output_dir}/merged", before)
    if merged is not None:
        whole = spark.read.parquet(batch_path(f"{output_dir}/merged", merged)).withColumn(BATCH_COL, F.lit(merged))
        stored = stored.where(F.col(BATCH_COL) > merged).unionByName(whole)
    newest = stored.groupBy("instituicao", "dia").agg(F.max_by(F.struct(*totals), BATCH_COL).alias("_newest"))
    return newest.select("instituicao", "dia", "_newest.*")


def start_daily_net_flow(ledger_stream: DataFrame, checkpoint_dir: str, output_dir: str,
                         available_now: bool = True, merge_every: int = 100) -> StreamingQuery:
    """Keep daily flows per institution current. Each batch stores only the days that it changed;
    ``daily_net_flow`` reads them. Every ``merge_every`` batches the totals of all days are stored
    together, so that reading them doesn't slow down with the age of the stream. Changes up to the
    newest merged batch are no longer read and may be deleted."""
    spark = ledger_stream.sparkSession

    def store(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{output_dir}/changes", batch_id)
        if (batch_id + 1) % merge_every == 0:
            # A repeated batch starts from the totals merged before it.
            write_batch(daily_net_flow(spark, output_dir, before=batch_id), f"{output_dir}/merged", batch_id)

    return (daily_net_flow_state(ledger_stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir).foreachBatch(store)
            .trigger(availableNow=available_now).start())


def fact_table(spark: SparkSession, fact_dir: str) -> DataFrame:
    return spark.read.parquet(fact_dir).drop(BATCH_COL)


def dimension_table(spark: SparkSession, dims_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{dims_dir}/{name}").drop(BATCH_COL)
