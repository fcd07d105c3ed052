"""Analytics jobs over the stored refined ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashlake.jobs import sql_parts as sql
from cashlake.jobs.ledger import silver
from cashlake.operators import analytics


def supplier_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.supplier_name_variants(silver(spark, tables_dir))


def supplier_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.supplier_entity_resolution(silver(spark, tables_dir))


def possible_double_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.possible_double_postings(silver(spark, tables_dir))


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.amount_outliers(silver(spark, tables_dir))


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.recurring_payments(silver(spark, tables_dir))


def approx_distinct_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_suppliers(silver(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_amount_quantiles(silver(spark, tables_dir))


def approx_heavy_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.heavy_suppliers(silver(spark, tables_dir))


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.audit_sample(silver(spark, tables_dir), 0.01, 42)


def suggest_item_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.suggest_item_codes(silver(spark, tables_dir))


def forecast_monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.forecast_monthly_net_flow(silver(spark, tables_dir))


# Reference SQL (DuckDB) stating what each job returns.

_KEY = "lower(regexp_replace(regexp_replace(regexp_replace(fornecedor, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '\\.$', ''))"

SUPPLIER_NAME_VARIANTS_SQL = f"""SELECT chave, list_sort(list(fornecedor)) AS variantes, CAST(sum(n) AS BIGINT) AS linhas
FROM (SELECT fornecedor, {_KEY} AS chave, count(*) AS n FROM silver_ledger WHERE fornecedor <> '' GROUP BY fornecedor)
GROUP BY chave HAVING count(*) >= 2"""

_ROWS = f"""(SELECT row_ord, instituicao, fornecedor, valor_texto, numero_documento, tipo,
  {sql.amount_sql('valor_texto')} AS valor, CAST({sql.date_sql('data_texto')} AS DATE) AS dia FROM silver_ledger)"""

POSSIBLE_DOUBLE_POSTINGS_SQL = f"""SELECT a.row_ord AS row_ord_a, b.row_ord AS row_ord_b, a.instituicao, a.fornecedor, a.valor,
  CAST(abs(b.dia - a.dia) AS INT) AS dias
FROM {_ROWS} a JOIN {_ROWS} b
  ON a.instituicao = b.instituicao AND a.fornecedor = b.fornecedor AND a.valor_texto = b.valor_texto
 AND a.row_ord < b.row_ord AND abs(b.dia - a.dia) <= 3 AND a.numero_documento <> b.numero_documento
WHERE a.fornecedor <> '' AND a.valor IS NOT NULL AND a.dia IS NOT NULL AND b.valor IS NOT NULL AND b.dia IS NOT NULL"""

AMOUNT_OUTLIERS_SQL = f"""WITH o AS (SELECT row_ord, fornecedor, valor, abs(valor) AS x FROM {_ROWS}
           WHERE tipo = 'Saida' AND fornecedor <> '' AND valor IS NOT NULL),
m AS (SELECT fornecedor, quantile_cont(CAST(x AS DOUBLE), 0.5) AS mediana FROM o GROUP BY fornecedor HAVING count(*) >= 20),
d AS (SELECT o.*, m.mediana, abs(CAST(o.x AS DOUBLE) - m.mediana) AS dev FROM o JOIN m USING (fornecedor)),
a AS (SELECT fornecedor, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY fornecedor)
SELECT row_ord, fornecedor, valor, mediana, mad FROM d JOIN a USING (fornecedor)
WHERE mad > 0 AND CAST(x AS DOUBLE) > mediana + 5 * mad"""

RECURRING_PAYMENTS_SQL = f"""WITH m AS (SELECT instituicao, fornecedor, year(dia) * 12 + month(dia) - 1 AS mi, sum(abs(valor)) AS total
           FROM {_ROWS} WHERE tipo = 'Saida' AND fornecedor <> '' AND valor IS NOT NULL AND dia IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, mi - row_number() OVER (PARTITION BY instituicao, fornecedor ORDER BY mi) AS g FROM m),
runs AS (SELECT instituicao, fornecedor, count(*) AS meses, min(mi) AS s, sum(total) AS t FROM r GROUP BY 1, 2, g),
best AS (SELECT *, row_number() OVER (PARTITION BY instituicao, fornecedor ORDER BY meses DESC, s) AS k FROM runs)
SELECT instituicao, fornecedor, CAST(meses AS INT) AS meses, make_date(CAST(s // 12 AS INT), CAST(s % 12 + 1 AS INT), 1) AS inicio,
  CAST(t AS DOUBLE) / meses AS valor_medio FROM best WHERE k = 1 AND meses >= 6"""

APPROX_HEAVY_SUPPLIERS_SQL = """SELECT fornecedor, CAST(count(*) AS DOUBLE) AS linhas FROM silver_ledger GROUP BY fornecedor
HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_ledger)"""
