"""Jobs that model, check and describe the star schema of the stored refined ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlake.jobs import sql_parts as sql
from cashlake.jobs.ledger import AS_OF, silver
from cashlake.operators import quality
from cashlake.operators.dimensions import build_star_dimensions
from cashlake.operators.facts import build_fact
from cashlake.plans import gold
from cashlake.session import checkpoint, new_work_dir
from cashlake.sources.tables import read_table


def _star(spark: SparkSession, tables_dir: str):
    ledger = silver(spark, tables_dir)
    dims = build_star_dimensions(ledger)
    return ledger, dims, build_fact(ledger, AS_OF, dims)


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model, check and write the nine tables and the run manifest; one row per table."""
    return gold.silver_to_gold(spark, silver(spark, tables_dir), new_work_dir(spark, "lake"), AS_OF,
                               read_table(spark, tables_dir, "landed_objects"))


def table_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run manifest of a modelling run, as written to metadata.json."""
    lake = new_work_dir(spark, "lake")
    gold.silver_to_gold(spark, silver(spark, tables_dir), lake, AS_OF)
    version = gold.current_version(spark, lake)
    return spark.read.schema(
        "data_processamento string, bucket string, caminho_base string, "
        "dimensoes map<string,struct<num_linhas:bigint,colunas:array<string>>>, "
        "fato struct<nome:string,num_linhas:bigint,colunas:array<string>>").json(f"{version}/metadata.json")


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.batch_summary(silver(spark, tables_dir))


def null_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, fact = _star(spark, tables_dir)
    return quality.null_key_profile(fact)


def unparsed_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unparsed_values_report(silver(spark, tables_dir))


def duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_entries(silver(spark, tables_dir))


def reconcile_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, dims, fact = _star(spark, tables_dir)
    return quality.reconcile_amounts(ledger, fact, dims["dim_instituicao"])


def referential_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = silver(spark, tables_dir)
    # The checks read each table more than once, so they read stored ones.
    dims = {name: checkpoint(dim) for name, dim in build_star_dimensions(ledger).items()}
    return quality.referential_integrity_check(ledger, checkpoint(build_fact(ledger, AS_OF, dims)), dims)


def profile_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and bounds of every column of the modelled tables."""
    lake = new_work_dir(spark, "lake")
    gold.silver_to_gold(spark, silver(spark, tables_dir), lake, AS_OF)
    return gold.profile_star_schema(spark, lake)


def preview_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred fact rows with the smallest row_ord."""
    ledger = silver(spark, tables_dir)
    first = ledger.orderBy("row_ord").limit(100)
    return build_fact(first, AS_OF, build_star_dimensions(ledger)).orderBy("row_ord")


# Reference SQL (DuckDB) stating what each job returns.

_FACT = sql.fact_sql(AS_OF.isoformat(sep=" "))

BATCH_SUMMARY_SQL = """SELECT CAST(count(*) AS BIGINT) AS num_linhas, CAST(16 AS BIGINT) AS num_colunas,
  (SELECT string_agg(instituicao, ',' ORDER BY f) FROM
     (SELECT instituicao, min(row_ord) AS f FROM silver_ledger GROUP BY instituicao)) AS instituicoes
FROM silver_ledger"""

NULL_KEY_PROFILE_SQL = f"""WITH fact AS ({_FACT}),
t AS (SELECT count(*) AS n, {', '.join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in (
    'sk_instituicao', 'sk_tipo_lancamento', 'sk_categoria', 'fk_categoria', 'sk_conta',
    'sk_centro_custo', 'sk_forma_pagamento', 'sk_fornecedor', 'sk_tempo'))} FROM fact)
SELECT coluna, CAST(nulos AS BIGINT) AS nulos,
       CAST(round(CAST(nulos AS DECIMAL(20,0)) * 100 / n, 1) AS DECIMAL(5,1)) AS percentual, nulos > 0 AS alerta
FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (n)) INTO NAME coluna VALUE nulos)"""

UNPARSED_VALUES_REPORT_SQL = f"""SELECT instituicao, CAST(count(*) AS BIGINT) AS linhas,
  CAST(count(*) FILTER (WHERE data_texto = '') AS BIGINT) AS datas_vazias,
  CAST(count(*) FILTER (WHERE data_texto <> '' AND {sql.date_sql('data_texto')} IS NULL) AS BIGINT) AS datas_invalidas,
  CAST(count(*) FILTER (WHERE valor_texto = '') AS BIGINT) AS valores_vazios,
  CAST(count(*) FILTER (WHERE valor_texto <> '' AND {sql.amount_sql('valor_texto')} IS NULL) AS BIGINT) AS valores_invalidos
FROM silver_ledger GROUP BY instituicao"""

DUPLICATE_ENTRIES_SQL = """SELECT min(row_ord) AS primeiro_row_ord, CAST(count(*) AS BIGINT) AS copias,
  instituicao, data_texto, fornecedor, valor_texto, numero_documento
FROM silver_ledger
GROUP BY ALL HAVING count(*) > 1""".replace("GROUP BY ALL", "GROUP BY data_texto, tipo, codigo_categoria, descricao_categoria, codigo_item, descricao_item, conta, centro_custo, forma_pagamento, fornecedor, valor_texto, historico, numero_documento, origem, pessoa_lancamento, instituicao")

RECONCILE_AMOUNTS_SQL = f"""SELECT instituicao, CAST(count(*) AS BIGINT) AS linhas_silver, CAST(count(*) AS BIGINT) AS linhas_fato,
  CAST(sum(v) AS DECIMAL(28,2)) AS total_silver, CAST(sum(v) AS DECIMAL(28,2)) AS total_fato,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS valores_nulos,
  CAST(sum(v) - sum(v) AS DECIMAL(28,2)) AS diferenca
FROM (SELECT instituicao, {sql.amount_sql('valor_texto')} AS v FROM silver_ledger) GROUP BY instituicao"""

PREVIEW_FACT_SQL = f"SELECT * FROM ({_FACT}) ORDER BY row_ord LIMIT 100"

REFERENTIAL_INTEGRITY_CHECK_SQL = """SELECT verificacao, CAST(0 AS BIGINT) AS violacoes, 'PASS' AS resultado
FROM (SELECT unnest(['fk_instituicao', 'pk_instituicao', 'fk_tipo_lancamento', 'pk_tipo_lancamento',
  'fk_categoria', 'pk_categoria', 'fk_conta', 'pk_conta', 'fk_centro_custo', 'pk_centro_custo',
  'fk_forma_pagamento', 'pk_forma_pagamento', 'fk_fornecedor', 'pk_fornecedor', 'fk_tempo', 'pk_tempo',
  'linhas_fato', 'total_valor']) AS verificacao)"""


PUBLISHED_BEFORE = "2025-07-01"


def merge_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier dimension published from entries dated before July 2025, upserted with
    the whole ledger and written in place of the published one."""
    from cashlake.functions.parsing import parse_entry_date
    from cashlake.operators.dimensions import build_label_dimension, merge_dimension_members as merge
    from cashlake.sources.layers import replace_table

    ledger = silver(spark, tables_dir)
    earlier = ledger.where(F.to_date(parse_entry_date("data_texto")) < F.lit(PUBLISHED_BEFORE).cast("date"))
    folder = f"{new_work_dir(spark, 'lake')}/dim_fornecedor"
    published = replace_table(build_label_dimension(earlier, "dim_fornecedor"), folder)
    return replace_table(merge(published, ledger, "dim_fornecedor"), folder)


MERGE_DIMENSION_MEMBERS_SQL = f"""WITH s AS (SELECT *, coalesce(nullif(fornecedor, ''), 'Não Informado') AS f,
                  CAST({sql.date_sql('data_texto')} AS DATE) AS d FROM silver_ledger),
p AS (SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS sk_fornecedor, f AS fornecedor
      FROM (SELECT f, min(row_ord) AS first_seen FROM s WHERE d < DATE '{PUBLISHED_BEFORE}' GROUP BY f)),
a AS (SELECT f AS fornecedor, min(row_ord) AS first_seen FROM s GROUP BY f)
SELECT sk_fornecedor, fornecedor, false AS novo FROM p
UNION ALL
SELECT CAST((SELECT coalesce(max(sk_fornecedor), 0) FROM p) + row_number() OVER (ORDER BY first_seen) AS BIGINT), fornecedor, true
FROM a WHERE fornecedor NOT IN (SELECT fornecedor FROM p)"""
