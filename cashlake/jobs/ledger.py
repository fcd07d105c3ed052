"""Jobs over the stored refined ledger: parsing views, dimensions, the fact, reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cashlake.functions.parsing import parse_amount, parse_entry_date
from cashlake.operators import dimensions as dims
from cashlake.operators import facts, reports
from cashlake.jobs import sql_parts as sql
from cashlake.sources.tables import read_table

# Run time stamped on every loaded fact row; fixed so that reruns give equal tables.
AS_OF = dt.datetime(2026, 1, 10, 0, 0, 0)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_ledger")


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry-date text next to its parsed timestamp, per ledger row."""
    return silver(spark, tables_dir).select(
        "row_ord", "data_texto", parse_entry_date("data_texto").alias("data"))


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount text next to its parsed decimal, per ledger row."""
    return silver(spark, tables_dir).select(
        "row_ord", "valor_texto", parse_amount("valor_texto").alias("valor"))


def dimension(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return dims.build_dimension(silver(spark, tables_dir), name)

    job.__name__ = name
    job.__doc__ = f"The {name} dimension built from the stored refined ledger."
    return job


dim_instituicao = dimension("dim_instituicao")
dim_tipo_lancamento = dimension("dim_tipo_lancamento")
dim_categoria = dimension("dim_categoria")
dim_conta = dimension("dim_conta")
dim_centro_custo = dimension("dim_centro_custo")
dim_forma_pagamento = dimension("dim_forma_pagamento")
dim_fornecedor = dimension("dim_fornecedor")
dim_tempo = dimension("dim_tempo")
dim_origem = dimension("dim_origem")
dim_pessoa_lancamento = dimension("dim_pessoa_lancamento")
dim_categoria_type1 = dimension("dim_categoria_type1")


def build_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cash-flow fact of the stored refined ledger."""
    return facts.build_fact(silver(spark, tables_dir), AS_OF)


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten suppliers with the highest summed amount."""
    return reports.top_suppliers(silver(spark, tables_dir), 10)


def entries_per_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per institution."""
    return reports.entries_per_institution(silver(spark, tables_dir))


# Reference SQL (DuckDB, over the stored tables as views) stating what each job returns.

PARSE_DATES_SQL = f"SELECT row_ord, data_texto, {sql.date_sql('data_texto')} AS data FROM silver_ledger"

PARSE_AMOUNTS_SQL = f"SELECT row_ord, valor_texto, {sql.amount_sql('valor_texto')} AS valor FROM silver_ledger"

DIM_INSTITUICAO_SQL = sql.label_dimension_sql("instituicao", "sk_instituicao", "instituicao", None)
DIM_TIPO_LANCAMENTO_SQL = sql.label_dimension_sql("tipo", "sk_tipo_lancamento", "tipo_lancamento", "Não Informado")
DIM_CONTA_SQL = sql.label_dimension_sql("conta", "sk_conta", "conta", "Não Informado")
DIM_CENTRO_CUSTO_SQL = sql.label_dimension_sql("centro_custo", "sk_centro_custo", "centro_custo", "Não Alocado")
DIM_FORMA_PAGAMENTO_SQL = sql.label_dimension_sql("forma_pagamento", "sk_forma_pagamento", "forma_pagamento", "Não Informado")
DIM_FORNECEDOR_SQL = sql.label_dimension_sql("fornecedor", "sk_fornecedor", "fornecedor", "Não Informado")
DIM_ORIGEM_SQL = sql.label_dimension_sql("origem", "sk_origem", "origem", "Não Informado")
DIM_PESSOA_LANCAMENTO_SQL = sql.label_dimension_sql("pessoa_lancamento", "sk_pessoa_lancamento", "pessoa_lancamento", "Não Informado")
DIM_CATEGORIA_SQL = sql.category_dimension_sql("arg_min")
DIM_CATEGORIA_TYPE1_SQL = sql.category_dimension_sql("arg_max")
DIM_TEMPO_SQL = sql.TIME_DIMENSION_SQL_BODY

BUILD_FACT_SQL = sql.fact_sql(AS_OF.isoformat(sep=" "))

TOP_SUPPLIERS_SQL = f"""SELECT fornecedor, CAST(sum(valor) AS DECIMAL(28,2)) AS total_gasto
FROM (SELECT {sql.default_sql('fornecedor', 'Não Informado')} AS fornecedor,
             {sql.amount_sql('valor_texto')} AS valor FROM silver_ledger)
GROUP BY fornecedor
ORDER BY total_gasto DESC NULLS LAST, fornecedor
LIMIT 10"""

ENTRIES_PER_INSTITUTION_SQL = """SELECT instituicao, CAST(count(*) AS BIGINT) AS total_movimentos
FROM silver_ledger GROUP BY instituicao"""
