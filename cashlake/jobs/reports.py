"""Report jobs over the stored refined ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cashlake.jobs import sql_parts as sql
from cashlake.jobs.ledger import silver
from cashlake.operators import reports
from cashlake.operators.dimensions import build_dimension
from cashlake.sources.tables import read_table

PERIOD_START = dt.date(2025, 3, 1)
PERIOD_END = dt.date(2025, 6, 30)


def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_period(silver(spark, tables_dir), PERIOD_START, PERIOD_END)


def monthly_cash_flow_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_cash_flow_by_category(silver(spark, tables_dir))


def direct_cash_flow_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.direct_cash_flow_statement(silver(spark, tables_dir))


def indirect_cash_flow_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.indirect_cash_flow_statement(silver(spark, tables_dir), read_table(spark, tables_dir, "accruals"))


def running_balance_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.running_balance_by_account(silver(spark, tables_dir))


def flow_by_cost_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flow_by_cost_centre(silver(spark, tables_dir))


def payment_method_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_method_pivot(silver(spark, tables_dir))


def institution_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.institution_month_trend(silver(spark, tables_dir))


def top_suppliers_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_suppliers_by_institution(silver(spark, tables_dir), 5)


def inflow_outflow_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.inflow_outflow_rollup(silver(spark, tables_dir))


def category_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_hierarchy(build_dimension(silver(spark, tables_dir), "dim_categoria"))


def account_label_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_label_parts(build_dimension(silver(spark, tables_dir), "dim_conta"))


# Reference SQL (DuckDB) stating what each job returns.

ENTRIES_SQL = f"""(SELECT *, CASE WHEN tipo = 'Entrada' THEN abs(valor) ELSE 0 END AS entrada,
  CASE WHEN tipo = 'Saida' THEN abs(valor) ELSE 0 END AS saida,
  CAST(data AS DATE) AS dia, CAST(year(data) AS INT) AS ano, CAST(month(data) AS INT) AS mes,
  CAST(quarter(data) AS INT) AS trimestre
FROM (SELECT *, {sql.amount_sql('valor_texto')} AS valor, {sql.date_sql('data_texto')} AS data FROM silver_ledger)
WHERE valor IS NOT NULL AND data IS NOT NULL AND tipo IN ('Entrada', 'Saida'))"""

_FLOWS = "CAST(sum(entrada) AS DECIMAL(28,2)) AS entradas, CAST(sum(saida) AS DECIMAL(28,2)) AS saidas"
_NET = "CAST(sum(entrada) - sum(saida) AS DECIMAL(28,2)) AS liquido"

FILTER_PERIOD_SQL = f"""SELECT row_ord, instituicao, data_texto, data FROM
  (SELECT *, {sql.date_sql('data_texto')} AS data FROM silver_ledger)
WHERE CAST(data AS DATE) BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'"""

MONTHLY_CASH_FLOW_BY_CATEGORY_SQL = f"""SELECT instituicao, ano, mes, coalesce(nullif(codigo_categoria, ''), 'NAO_ALOCADO') AS codigo_categoria,
  {_FLOWS}, {_NET}, CAST(count(*) AS BIGINT) AS lancamentos
FROM {ENTRIES_SQL} GROUP BY 1, 2, 3, 4"""

_MONTHLY = f"SELECT instituicao, ano, mes, {_FLOWS}, {_NET} FROM {ENTRIES_SQL} GROUP BY 1, 2, 3"

DIRECT_CASH_FLOW_STATEMENT_SQL = f"""SELECT *, CAST(sum(liquido) OVER (PARTITION BY instituicao ORDER BY ano, mes) AS DECIMAL(28,2)) AS saldo_acumulado
FROM ({_MONTHLY})"""

INDIRECT_CASH_FLOW_STATEMENT_SQL = f"""SELECT instituicao, ano, mes, lucro_liquido, depreciacao, variacao_contas_receber,
  variacao_contas_pagar, caixa_operacional, liquido AS caixa_realizado, CAST(liquido - caixa_operacional AS DECIMAL(28,2)) AS diferenca
FROM (SELECT *, CAST(lucro_liquido + depreciacao - variacao_contas_receber + variacao_contas_pagar AS DECIMAL(28,2)) AS caixa_operacional
  FROM (SELECT instituicao, ano, mes, CAST(sum(lucro_liquido) AS DECIMAL(28,2)) AS lucro_liquido,
      CAST(coalesce(sum(depreciacao), 0) AS DECIMAL(28,2)) AS depreciacao,
      CAST(sum(variacao_contas_receber) AS DECIMAL(28,2)) AS variacao_contas_receber,
      CAST(sum(variacao_contas_pagar) AS DECIMAL(28,2)) AS variacao_contas_pagar FROM accruals GROUP BY 1, 2, 3))
FULL JOIN ({_MONTHLY}) USING (instituicao, ano, mes)"""

RUNNING_BALANCE_BY_ACCOUNT_SQL = f"""SELECT *, CAST(sum(liquido) OVER (PARTITION BY instituicao, conta ORDER BY dia) AS DECIMAL(28,2)) AS saldo
FROM (SELECT instituicao, coalesce(nullif(conta, ''), 'Não Informado') AS conta, dia, {_NET} FROM {ENTRIES_SQL} GROUP BY 1, 2, 3)"""

FLOW_BY_COST_CENTRE_SQL = f"""SELECT *, CASE WHEN sum(saidas) OVER (PARTITION BY instituicao) <> 0
  THEN CAST(saidas AS DOUBLE) * 100 / CAST(sum(saidas) OVER (PARTITION BY instituicao) AS DOUBLE) END AS participacao_saidas
FROM (SELECT instituicao, coalesce(nullif(centro_custo, ''), 'Não Alocado') AS centro_custo, {_FLOWS},
  CAST(count(*) AS BIGINT) AS lancamentos FROM {ENTRIES_SQL} GROUP BY 1, 2)"""

_METHODS = [("pix", "pix"), ("boleto", "boleto"), ("transferencia", "transferencia"),
            ("cartao_de_credito", "cartao de credito"), ("debito_automatico", "debito automatico"),
            ("dinheiro", "dinheiro"), ("cheque", "cheque")]
PAYMENT_METHOD_PIVOT_SQL = "SELECT instituicao, " + ", ".join(
    f"CAST(coalesce(sum(saida) FILTER (WHERE lower(trim(forma_pagamento)) = '{v}'), 0) AS DECIMAL(28,2)) AS {c}"
    for c, v in _METHODS) + ", CAST(coalesce(sum(saida) FILTER (WHERE lower(trim(forma_pagamento)) NOT IN (" + ", ".join(
    f"'{v}'" for _, v in _METHODS) + f")), 0) AS DECIMAL(28,2)) AS outros FROM {ENTRIES_SQL} WHERE tipo = 'Saida' GROUP BY instituicao"

INSTITUTION_MONTH_TREND_SQL = f"""SELECT m.instituicao, m.ano, m.mes, m.liquido, p.liquido AS liquido_anterior,
  CASE WHEN p.liquido IS NOT NULL AND p.liquido <> 0
    THEN CAST(m.liquido - p.liquido AS DOUBLE) * 100 / abs(CAST(p.liquido AS DOUBLE)) END AS variacao_pct
FROM ({_MONTHLY}) m LEFT JOIN ({_MONTHLY}) p
  ON p.instituicao = m.instituicao AND p.ano * 12 + p.mes = m.ano * 12 + m.mes - 1"""

TOP_SUPPLIERS_BY_INSTITUTION_SQL = f"""SELECT instituicao, CAST(posicao AS INT) AS posicao, fornecedor, total_pago FROM (
  SELECT *, row_number() OVER (PARTITION BY instituicao ORDER BY total_pago DESC, fornecedor) AS posicao FROM (
    SELECT instituicao, coalesce(nullif(fornecedor, ''), 'Não Informado') AS fornecedor,
           CAST(sum(saida) AS DECIMAL(28,2)) AS total_pago
    FROM {ENTRIES_SQL} WHERE tipo = 'Saida' GROUP BY 1, 2)
  WHERE fornecedor <> 'Não Informado') WHERE posicao <= 5"""

INFLOW_OUTFLOW_ROLLUP_SQL = f"""SELECT CASE grouping(ano, trimestre, instituicao) WHEN 0 THEN 'instituicao' WHEN 1 THEN 'trimestre'
  WHEN 3 THEN 'ano' ELSE 'total' END AS nivel, ano, trimestre, instituicao, {_FLOWS}, {_NET}
FROM {ENTRIES_SQL} GROUP BY ROLLUP (ano, trimestre, instituicao)"""

CATEGORY_HIERARCHY_SQL = f"""SELECT sk_categoria, codigo_item,
  CASE WHEN codigo_item = 'NAO_ALOCADO' THEN 'NAO_ALOCADO' ELSE split_part(codigo_item, '.', 1) END AS nivel1,
  CASE WHEN codigo_item = 'NAO_ALOCADO' THEN 'NAO_ALOCADO' WHEN len(string_split(codigo_item, '.')) >= 2
       THEN array_to_string(string_split(codigo_item, '.')[1:2], '.') END AS nivel2,
  CASE WHEN codigo_item = 'NAO_ALOCADO' THEN 'NAO_ALOCADO' WHEN len(string_split(codigo_item, '.')) >= 3
       THEN array_to_string(string_split(codigo_item, '.')[1:3], '.') END AS nivel3,
  CASE WHEN codigo_item = 'NAO_ALOCADO' THEN 'nao_alocado' WHEN split_part(codigo_item, '.', 1) = '1' THEN 'receita' ELSE 'despesa' END AS classe
FROM ({sql.category_dimension_sql('arg_min')})"""

_ACCOUNT = "'^(.+) (CC|APLICACAO|POUPANCA) ([0-9-]+)$'"
ACCOUNT_LABEL_PARTS_SQL = f"""SELECT sk_conta, conta,
  CASE WHEN regexp_matches(conta, {_ACCOUNT}) THEN regexp_extract(conta, {_ACCOUNT}, 1) END AS banco,
  CASE WHEN regexp_matches(conta, {_ACCOUNT}) THEN regexp_extract(conta, {_ACCOUNT}, 2)
       WHEN starts_with(conta, 'CAIXA ') THEN 'CAIXA' END AS tipo,
  CASE WHEN regexp_matches(conta, {_ACCOUNT}) THEN regexp_extract(conta, {_ACCOUNT}, 3) END AS numero
FROM ({sql.label_dimension_sql('conta', 'sk_conta', 'conta', 'Não Informado')})"""


def signed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger amounts signed by direction."""
    return reports.signed_amounts(silver(spark, tables_dir))


SIGNED_AMOUNTS_SQL = f"""SELECT row_ord, instituicao, tipo, v AS valor,
  CAST(CASE WHEN tipo = 'Entrada' THEN abs(v) WHEN tipo = 'Saida' THEN -abs(v) END AS DECIMAL(18,2)) AS valor_assinado
FROM (SELECT *, {sql.amount_sql('valor_texto')} AS v FROM silver_ledger)"""
