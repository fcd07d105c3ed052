"""Reports over the ledger and the star schema: rankings, counts, cash-flow statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashlake.functions.parsing import parse_amount, parse_entry_date
from cashlake.operators.dimensions import LABEL_DIMENSIONS, NOT_PROVIDED, UNALLOCATED, UNALLOCATED_CODE, with_default

TOTAL_TYPE = "decimal(28,2)"
INFLOW = "Entrada"
OUTFLOW = "Saida"


def top_suppliers(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` suppliers with the highest summed amount over the whole fact.

    Every fact row carries the key of its defaulted supplier label and keys and labels are
    one-to-one, so summing by the label is the same as summing by key and joining the
    dimension; it needs one partial-then-final aggregation and no join. No entry-type
    filter: inflows count too, and the not-provided member competes. Ties go to the
    smaller label (binary order); suppliers whose amounts are all null rank last.
    """
    supplier = LABEL_DIMENSIONS["dim_fornecedor"].member().alias("fornecedor")
    totals = (silver.select(supplier, parse_amount("valor_texto").alias("valor"))
              .groupBy("fornecedor")
              .agg(F.sum("valor").cast(TOTAL_TYPE).alias("total_gasto")))
    return totals.orderBy(F.col("total_gasto").desc_nulls_last(), F.col("fornecedor").asc()).limit(n)


def top_suppliers_from_star(fact: DataFrame, dim_fornecedor: DataFrame, n: int = 10) -> DataFrame:
    """``top_suppliers`` over published star tables: the fact is aggregated per key first,
    so only one row per supplier meets the dimension in the join."""
    totals = fact.groupBy("sk_fornecedor").agg(F.sum("valor").cast(TOTAL_TYPE).alias("total_gasto"))
    return (totals.join(dim_fornecedor, "sk_fornecedor")
            .select("fornecedor", "total_gasto")
            .orderBy(F.col("total_gasto").desc_nulls_last(), F.col("fornecedor").asc())
            .limit(n))


def entries_per_institution(silver: DataFrame) -> DataFrame:
    """Fact rows per institution label (institutions have no default member, so the label
    is the ledger value itself)."""
    return (silver.groupBy("instituicao")
            .agg(F.count(F.lit(1)).alias("total_movimentos")))


def entries_per_institution_from_star(fact: DataFrame, dim_instituicao: DataFrame) -> DataFrame:
    """``entries_per_institution`` over published star tables, aggregated before the join."""
    counts = fact.groupBy("sk_instituicao").agg(F.count(F.lit(1)).alias("total_movimentos"))
    return counts.join(dim_instituicao, "sk_instituicao").select("instituicao", "total_movimentos")


def cash_entries(silver: DataFrame) -> DataFrame:
    """Ledger rows that count in cash-flow reports: a parsed date, a parsed amount, and an
    inflow or outflow type. ``entrada``/``saida`` hold the absolute amount on their side and
    0 on the other."""
    valor = parse_amount("valor_texto")
    data = parse_entry_date("data_texto")
    rows = silver.select("*", valor.alias("valor"), data.alias("data")).where(
        F.col("valor").isNotNull() & F.col("data").isNotNull() & F.col("tipo").isin(INFLOW, OUTFLOW))
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.withColumns({
        "entrada": F.when(F.col("tipo") == INFLOW, F.abs("valor")).otherwise(zero),
        "saida": F.when(F.col("tipo") == OUTFLOW, F.abs("valor")).otherwise(zero),
        "dia": F.to_date("data"),
        "ano": F.year("data"),
        "mes": F.month("data"),
        "trimestre": F.quarter("data"),
    })


def _flows() -> list[Column]:
    return [F.sum("entrada").cast(TOTAL_TYPE).alias("entradas"),
            F.sum("saida").cast(TOTAL_TYPE).alias("saidas")]


def _net() -> Column:
    return (F.col("entradas") - F.col("saidas")).cast(TOTAL_TYPE).alias("liquido")


def filter_period(silver: DataFrame, start, end) -> DataFrame:
    """Ledger rows whose entry date (calendar day) lies in [start, end]."""
    data = parse_entry_date("data_texto")
    return (silver.select("row_ord", "instituicao", "data_texto", data.alias("data"))
            .where(F.to_date("data").between(F.lit(start), F.lit(end))))


def monthly_cash_flow_by_category(silver: DataFrame) -> DataFrame:
    """Monthly inflows, outflows and net per institution and category code."""
    entries = cash_entries(silver).withColumn(
        "codigo_categoria", with_default("codigo_categoria", UNALLOCATED_CODE))
    return (entries.groupBy("instituicao", "ano", "mes", "codigo_categoria")
            .agg(*_flows(), F.count(F.lit(1)).alias("lancamentos"))
            .select("instituicao", "ano", "mes", "codigo_categoria", "entradas", "saidas", _net(),
                    F.col("lancamentos").cast("bigint")))


def monthly_flows(silver: DataFrame) -> DataFrame:
    """Inflows, outflows and net per institution and calendar month."""
    return (cash_entries(silver).groupBy("instituicao", "ano", "mes").agg(*_flows())
            .select("instituicao", "ano", "mes", "entradas", "saidas", _net()))


def direct_cash_flow_statement(silver: DataFrame) -> DataFrame:
    """Direct-method statement per institution and month with the running cash position.
    The running sum runs over one institution's months only, after aggregation."""
    months = Window.partitionBy("instituicao").orderBy("ano", "mes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly_flows(silver).withColumn(
        "saldo_acumulado", F.sum("liquido").over(months).cast(TOTAL_TYPE))


def indirect_cash_flow_statement(silver: DataFrame, accruals: DataFrame) -> DataFrame:
    """Indirect-method statement per institution and month: net income, plus depreciation, less
    the increase of receivables, plus that of payables, is the cash from operations. It stands
    beside the ledger's net cash, with the difference.

    Late adjustments of a month are added to it. Without assets there is no depreciation; if net
    income or a change of working capital is unknown, so is the cash that follows from it. Months
    that only one side has stay."""
    names = ["lucro_liquido", "depreciacao", "variacao_contas_receber", "variacao_contas_pagar"]
    months = (accruals.groupBy("instituicao", "ano", "mes").agg(*[F.sum(c).cast(TOTAL_TYPE).alias(c) for c in names])
              .withColumn("depreciacao", F.coalesce("depreciacao", F.lit(0).cast(TOTAL_TYPE))))
    derived = (F.col("lucro_liquido") + F.col("depreciacao") - F.col("variacao_contas_receber") + F.col("variacao_contas_pagar"))
    cash = monthly_flows(silver).select("instituicao", "ano", "mes", F.col("liquido").alias("caixa_realizado"))
    return (months.withColumn("caixa_operacional", derived.cast(TOTAL_TYPE)).join(cash, ["instituicao", "ano", "mes"], "full")
            .withColumn("diferenca", (F.col("caixa_realizado") - F.col("caixa_operacional")).cast(TOTAL_TYPE)))


def running_balance_by_account(silver: DataFrame) -> DataFrame:
    """Daily net movement and running balance of every account of every institution."""
    entries = cash_entries(silver).withColumn(
        "conta", with_default("conta", NOT_PROVIDED))
    days = (entries.groupBy("instituicao", "conta", "dia").agg(*_flows())
            .select("instituicao", "conta", "dia", _net()))
    running = Window.partitionBy("instituicao", "conta").orderBy("dia").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("saldo", F.sum("liquido").over(running).cast(TOTAL_TYPE))


def flow_by_cost_centre(silver: DataFrame) -> DataFrame:
    """Inflows and outflows per institution and cost centre, with each centre's share of
    its institution's outflows (percent)."""
    entries = cash_entries(silver).withColumn(
        "centro_custo", with_default("centro_custo", UNALLOCATED))
    per = (entries.groupBy("instituicao", "centro_custo")
           .agg(*_flows(), F.count(F.lit(1)).cast("bigint").alias("lancamentos")))
    total = F.sum("saidas").over(Window.partitionBy("instituicao"))
    return per.withColumn(
        "participacao_saidas",
        F.when(total != 0, F.col("saidas").cast("double") * 100.0 / total.cast("double")))


# Payment methods that get their own column, by folded name, with the column they feed.
STANDARD_PAYMENT_METHODS = {
    "pix": "PIX", "boleto": "Boleto", "transferencia": "Transferencia",
    "cartao_de_credito": "Cartao de Credito", "debito_automatico": "Debito Automatico",
    "dinheiro": "Dinheiro", "cheque": "Cheque",
}


def payment_method_pivot(silver: DataFrame) -> DataFrame:
    """Outflows per institution, one column per standard payment method plus ``outros``.
    Methods are matched trimmed and case-insensitively; the pivot values are fixed, so no
    extra pass is needed to discover them."""
    method = F.lower(F.trim(F.col("forma_pagamento")))
    bucket = F.lit("outros")
    for column, name in reversed(list(STANDARD_PAYMENT_METHODS.items())):
        bucket = F.when(method == name.lower(), F.lit(column)).otherwise(bucket)
    outflows = cash_entries(silver).where(F.col("tipo") == OUTFLOW).withColumn("_metodo", bucket)
    columns = list(STANDARD_PAYMENT_METHODS) + ["outros"]
    pivoted = outflows.groupBy("instituicao").pivot("_metodo", columns).agg(F.sum("saida"))
    return pivoted.select("instituicao", *[
        F.coalesce(F.col(c), F.lit(0)).cast(TOTAL_TYPE).alias(c) for c in columns])


def institution_month_trend(silver: DataFrame) -> DataFrame:
    """Month-over-month change of each institution's net cash flow; the previous month
    only counts when it is the calendar month just before."""
    months = monthly_flows(silver).withColumn("_idx", F.col("ano") * 12 + F.col("mes"))
    order = Window.partitionBy("instituicao").orderBy("_idx")
    previous = F.when(F.lag("_idx").over(order) == F.col("_idx") - 1, F.lag("liquido").over(order))
    trend = months.withColumn("liquido_anterior", previous.cast(TOTAL_TYPE))
    return trend.select(
        "instituicao", "ano", "mes", "liquido", "liquido_anterior",
        F.when(F.col("liquido_anterior").isNotNull() & (F.col("liquido_anterior") != 0),
               (F.col("liquido") - F.col("liquido_anterior")).cast("double") * 100.0
               / F.abs(F.col("liquido_anterior")).cast("double")).alias("variacao_pct"))


def top_suppliers_by_institution(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` suppliers each institution paid most (outflows), not-provided excluded."""
    supplier = LABEL_DIMENSIONS["dim_fornecedor"].member()
    outflows = (cash_entries(silver).where(F.col("tipo") == OUTFLOW)
                .withColumn("fornecedor", supplier).where(F.col("fornecedor") != NOT_PROVIDED))
    totals = outflows.groupBy("instituicao", "fornecedor").agg(
        F.sum("saida").cast(TOTAL_TYPE).alias("total_pago"))
    rank = F.row_number().over(Window.partitionBy("instituicao").orderBy(
        F.col("total_pago").desc(), F.col("fornecedor").asc()))
    return (totals.withColumn("posicao", rank).where(F.col("posicao") <= k)
            .select("instituicao", "posicao", "fornecedor", "total_pago"))


def inflow_outflow_rollup(silver: DataFrame) -> DataFrame:
    """Flows rolled up from (year, quarter, institution) to quarter, year and total."""
    rolled = cash_entries(silver).rollup("ano", "trimestre", "instituicao").agg(
        *_flows(), F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, F.lit("instituicao"))
             .when(F.col("_level") == 1, F.lit("trimestre"))
             .when(F.col("_level") == 3, F.lit("ano"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("nivel"), "ano", "trimestre", "instituicao",
                         "entradas", "saidas", _net())


def category_hierarchy(dim_categoria: DataFrame) -> DataFrame:
    """Category levels from the dotted item code, and a revenue/expense class."""
    parts = F.split(F.col("codigo_item"), r"\.")
    n = F.size(parts)
    unallocated = F.col("codigo_item") == UNALLOCATED_CODE

    def level(k: int) -> Column:
        joined = F.array_join(F.slice(parts, 1, k), ".")
        return F.when(unallocated, F.lit(UNALLOCATED_CODE)).when(n >= k, joined)

    return dim_categoria.select(
        "sk_categoria", "codigo_item",
        level(1).alias("nivel1"), level(2).alias("nivel2"), level(3).alias("nivel3"),
        F.when(unallocated, F.lit("nao_alocado"))
         .when(F.element_at(parts, 1) == "1", F.lit("receita"))
         .otherwise(F.lit("despesa")).alias("classe"))


ACCOUNT_PATTERN = r"^(.+) (CC|APLICACAO|POUPANCA) ([0-9-]+)\z"


def account_label_parts(dim_conta: DataFrame) -> DataFrame:
    """Bank, account type and number split from account labels; cash boxes get type CAIXA."""
    label = F.col("conta")
    matched = label.rlike(ACCOUNT_PATTERN)

    def part(i: int) -> Column:
        return F.when(matched, F.regexp_extract(label, ACCOUNT_PATTERN, i))

    return dim_conta.select(
        "sk_conta", "conta", part(1).alias("banco"),
        F.when(matched, F.regexp_extract(label, ACCOUNT_PATTERN, 2))
         .when(label.startswith("CAIXA "), F.lit("CAIXA")).alias("tipo"),
        part(3).alias("numero"))


def signed_amounts(silver: DataFrame) -> DataFrame:
    """Each ledger row's amount with the sign of its direction: inflows positive, outflows
    negative (whatever sign the export wrote), null for other types or unparsable amounts."""
    valor = parse_amount("valor_texto")
    signed = (F.when(F.col("tipo") == INFLOW, F.abs(valor))
              .when(F.col("tipo") == OUTFLOW, -F.abs(valor)))
    return silver.select("row_ord", "instituicao", "tipo", valor.alias("valor"),
                         signed.cast("decimal(18,2)").alias("valor_assinado"))
