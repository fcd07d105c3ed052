"""Data-quality checks and run summaries of the refined ledger and the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashlake.functions.parsing import parse_amount, parse_entry_date

TOTAL_TYPE = "decimal(28,2)"


def batch_summary(silver: DataFrame, order_col: str = "row_ord") -> DataFrame:
    """One row: ledger rows, columns other than the order column, and the institutions
    joined by ',' in order of first appearance. Institutions are aggregated first, so only
    one row per institution is gathered."""
    per = silver.groupBy("instituicao").agg(
        F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    ordered = F.sort_array(F.collect_list(F.struct("_first", "instituicao")))
    return per.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("num_linhas"),
        F.lit(len(silver.columns) - 1).cast("bigint").alias("num_colunas"),
        F.array_join(F.transform(ordered, lambda s: s["instituicao"]), ",").alias("instituicoes"),
    )


def _share(count: Column, total: Column, scale: int) -> Column:
    exact = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.when(total > 0, F.round(exact, scale))


def null_key_profile(fact: DataFrame) -> DataFrame:
    """Null count and share (percent, one decimal, half up) of every ``sk_`` and ``fk_``
    column of the fact, with a warning flag. One pass over the fact."""
    keys = [c for c in fact.columns if c.startswith("sk_") or c.startswith("fk_")]
    counts = fact.agg(F.count(F.lit(1)).alias("_total"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in keys])
    long = counts.unpivot("_total", keys, "coluna", "nulos")
    return long.select(
        "coluna", F.col("nulos").cast("bigint").alias("nulos"),
        _share(F.col("nulos"), F.col("_total"), 1).cast("decimal(5,1)").alias("percentual"),
        (F.col("nulos") > 0).alias("alerta"))


def unparsed_values_report(silver: DataFrame) -> DataFrame:
    """Per institution: empty and unparsable dates and amounts."""
    date_text, amount_text = F.col("data_texto"), F.col("valor_texto")
    return silver.groupBy("instituicao").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(date_text == "").alias("datas_vazias"),
        F.count_if((date_text != "") & parse_entry_date(date_text).isNull()).alias("datas_invalidas"),
        F.count_if(amount_text == "").alias("valores_vazios"),
        F.count_if((amount_text != "") & parse_amount(amount_text).isNull()).alias("valores_invalidos"),
    ).select("instituicao", *[F.col(c).cast("bigint").alias(c) for c in (
        "linhas", "datas_vazias", "datas_invalidas", "valores_vazios", "valores_invalidos")])


def duplicate_entries(silver: DataFrame, order_col: str = "row_ord") -> DataFrame:
    """Groups of ledger rows equal in every column but the order column: first position,
    size, and identifying fields. Each group is reduced map-side before the shuffle."""
    others = [c for c in silver.columns if c != order_col]
    groups = silver.groupBy(*others).agg(
        F.min(order_col).alias("primeiro_row_ord"), F.count(F.lit(1)).alias("copias"))
    return groups.where(F.col("copias") > 1).select(
        "primeiro_row_ord", F.col("copias").cast("bigint"), "instituicao", "data_texto",
        "fornecedor", "valor_texto", "numero_documento")


def reconcile_amounts(silver: DataFrame, fact: DataFrame, dim_instituicao: DataFrame) -> DataFrame:
    """Per institution: rows and amount totals of the ledger and of the fact, null amounts,
    and the difference. Both sides are aggregated before they meet the institution labels."""
    ledger = silver.groupBy("instituicao").agg(
        F.count(F.lit(1)).alias("linhas_silver"),
        F.sum(parse_amount("valor_texto")).cast(TOTAL_TYPE).alias("total_silver"))
    modelled = (fact.groupBy("sk_instituicao").agg(
        F.count(F.lit(1)).alias("linhas_fato"),
        F.sum("valor").cast(TOTAL_TYPE).alias("total_fato"),
        F.count_if(F.col("valor").isNull()).alias("valores_nulos"))
        .join(dim_instituicao, "sk_instituicao").drop("sk_instituicao"))
    return ledger.join(modelled, "instituicao", "full").select(
        "instituicao",
        F.coalesce("linhas_silver", F.lit(0)).cast("bigint").alias("linhas_silver"),
        F.coalesce("linhas_fato", F.lit(0)).cast("bigint").alias("linhas_fato"),
        "total_silver", "total_fato",
        F.coalesce("valores_nulos", F.lit(0)).cast("bigint").alias("valores_nulos"),
        (F.col("total_fato") - F.col("total_silver")).cast(TOTAL_TYPE).alias("diferenca"))


DIMENSION_KEYS = {
    "instituicao": "dim_instituicao", "tipo_lancamento": "dim_tipo_lancamento",
    "categoria": "dim_categoria", "conta": "dim_conta", "centro_custo": "dim_centro_custo",
    "forma_pagamento": "dim_forma_pagamento", "fornecedor": "dim_fornecedor", "tempo": "dim_tempo",
}


def referential_integrity_check(silver: DataFrame, fact: DataFrame,
                                dimensions: dict[str, DataFrame]) -> DataFrame:
    """PASS/FAIL checks of a star schema: every fact key exists in its dimension, every
    dimension key is unique and within 1..n, fact rows equal ledger rows, and the fact's
    amount total equals the ledger's.

    All eight key lookups come from one pass over the fact: each row yields its (key
    name, key value) pairs, which are counted per distinct key before they meet the
    dimension keys, so only one row per key value is joined.
    """
    shorts = list(DIMENSION_KEYS)
    pairs = F.array(*[F.struct(F.lit(x).alias("nome"), F.col(f"sk_{x}").alias("chave")) for x in shorts])
    fact_keys = (fact.select(F.inline(pairs)).where(F.col("chave").isNotNull())
                 .groupBy("nome", "chave").agg(F.count(F.lit(1)).alias("_n")))
    dim_keys = None
    for short, table in DIMENSION_KEYS.items():
        keys = dimensions[table].select(F.lit(short).alias("nome"), F.col(f"sk_{short}").alias("chave"))
        dim_keys = keys if dim_keys is None else dim_keys.unionByName(keys)
    orphans = (fact_keys.join(dim_keys.distinct(), ["nome", "chave"], "left_anti")
               .groupBy("nome").agg(F.sum("_n").alias("violacoes"))
               .select(F.concat(F.lit("fk_"), F.col("nome")).alias("verificacao"), "violacoes"))
    per_key = dim_keys.groupBy("nome", "chave").agg(F.count(F.lit(1)).alias("_n"))
    sizes = per_key.groupBy("nome").agg(F.sum("_n").alias("_size"))
    outside = (F.col("_n") > 1) | (F.col("chave") < 1) | (F.col("chave") > F.col("_size"))
    bad_keys = (per_key.join(sizes, "nome").groupBy("nome")
                .agg(F.sum(F.when(outside, F.col("_n")).otherwise(F.lit(0))).alias("violacoes"))
                .select(F.concat(F.lit("pk_"), F.col("nome")).alias("verificacao"), "violacoes"))
    fact_totals = fact.agg(F.struct(F.count(F.lit(1)).alias("rows"), F.sum("valor").alias("total"))).scalar()
    ledger_totals = silver.agg(F.count(F.lit(1)).alias("s_rows"),
                               F.sum(parse_amount("valor_texto")).alias("s_total"))
    totals = ledger_totals.withColumns({"f_rows": fact_totals.getField("rows"),
                                        "f_total": fact_totals.getField("total")})
    totals = totals.select(F.inline(F.array(
        F.struct(F.lit("linhas_fato").alias("verificacao"), F.abs(F.col("f_rows") - F.col("s_rows")).alias("violacoes")),
        F.struct(F.lit("total_valor").alias("verificacao"),
                 F.when(F.col("f_total").eqNullSafe(F.col("s_total")), F.lit(0)).otherwise(F.lit(1))
                  .cast("bigint").alias("violacoes")))))
    names = [f"{kind}_{x}" for x in shorts for kind in ("fk", "pk")] + ["linhas_fato", "total_valor"]
    every = silver.sparkSession.createDataFrame([(n,) for n in names], "verificacao string")
    found = orphans.unionByName(bad_keys).unionByName(totals)
    result = every.join(found, "verificacao", "left")
    violations = F.coalesce(F.col("violacoes"), F.lit(0)).cast("bigint")
    return result.select("verificacao", violations.alias("violacoes"),
                         F.when(violations == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("resultado"))


def value_text(df: DataFrame, column: str) -> Column:
    """A column's values as text, times to the second."""
    text = F.col(column).cast("string")
    return F.substring(text, 1, 19) if df.schema[column].dataType.typeName().startswith("timestamp") else text


def profile_table(df: DataFrame, name: str, mean_of: str = "valor") -> DataFrame:
    """One row for each column of ``df``: nulls, exact number of distinct values, and the smallest
    and largest value as text, with the mean of column ``mean_of``."""
    columns = df.columns
    # The bounds are taken from typed values, so that numbers and times compare as such.
    bounds = df.agg(F.count(F.lit(1)).alias("linhas"), *[
        f(F.col(c)).alias(f"{part}_{k}") for k, c in enumerate(columns) for part, f in (("n", F.count), ("min", F.min), ("max", F.max))],
        *[(F.sum(c).cast("double") / F.count(c)).alias("media") for c in columns if c == mean_of])
    by_column = bounds.select("linhas", F.inline(F.array(*[F.struct(
        F.lit(c).alias("coluna"), F.lit(k + 1).cast("bigint").alias("posicao"), (F.col("linhas") - F.col(f"n_{k}")).alias("nulos"),
        value_text(bounds, f"min_{k}").alias("minimo"), value_text(bounds, f"max_{k}").alias("maximo"),
        (F.col("media") if c == mean_of else F.lit(None)).cast("double").alias("media")) for k, c in enumerate(columns)])))
    # Each value is counted once by its group, whatever the number of rows that have it.
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("_valor")) for c in columns])))
    distinct = values.where(F.col("_valor").isNotNull()).distinct().groupBy("coluna").agg(F.count(F.lit(1)).alias("distintos"))
    return by_column.join(distinct, "coluna", "left").select(
        F.lit(name).alias("tabela"), "coluna", "posicao", "linhas", "nulos", F.coalesce("distintos", F.lit(0)).cast("bigint").alias("distintos"),
        "minimo", "maximo", "media")
