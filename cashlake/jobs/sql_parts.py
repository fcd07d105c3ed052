"""DuckDB SQL fragments that state the parsing rules independently of the Spark code;
the reference SQL of the jobs is assembled from them and the tests compare both."""

from __future__ import annotations


def date_sql(col: str) -> str:
    """Entry-date text to timestamp: d/M/yyyy or yyyy-MM-dd, optional HH:mm:ss, else null."""
    return f"""(CASE
      WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({col}, '%d/%m/%Y')
      WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%d/%m/%Y %H:%M:%S')
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')
      WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')
    END)"""


def amount_sql(col: str) -> str:
    """Amount text to decimal(18,2): '.' deleted, ',' as decimal point, sign as written."""
    digits = f"replace({col}, '.', '')"
    return (f"(CASE WHEN regexp_full_match({digits}, '-?[0-9]+(,[0-9]{{1,2}})?') "
            f"THEN try_cast(replace({digits}, ',', '.') AS DECIMAL(18,2)) END)")


def default_sql(col: str, label: str) -> str:
    return f"coalesce(nullif({col}, ''), '{label}')"


def label_dimension_sql(source: str, key: str, label: str, default: str | None) -> str:
    member = source if default is None else default_sql(source, default)
    return f"""SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS {key}, {label}
FROM (SELECT {member} AS {label}, min(row_ord) AS first_seen FROM silver_ledger GROUP BY 1)"""


def category_dimension_sql(pick: str) -> str:
    """pick = 'arg_min' for labels of the code's first row, 'arg_max' for its last row."""
    return f"""WITH r AS (
  SELECT coalesce(nullif(codigo_item, ''), 'NAO_ALOCADO') AS codigo_item,
         coalesce(nullif(codigo_categoria, ''), 'NAO_ALOCADO') AS codigo_categoria,
         coalesce(nullif(descricao_categoria, ''), 'Não Alocado') AS descricao_categoria,
         coalesce(nullif(descricao_item, ''), 'Não Alocado') AS descricao_item,
         row_ord
  FROM silver_ledger),
m AS (
  SELECT codigo_item, min(row_ord) AS first_seen,
         {pick}(codigo_categoria, row_ord) AS codigo_categoria,
         {pick}(descricao_categoria, row_ord) AS descricao_categoria,
         {pick}(descricao_item, row_ord) AS descricao_item
  FROM r GROUP BY codigo_item)
SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS sk_categoria,
       codigo_item AS fk_categoria, codigo_categoria, descricao_categoria, codigo_item, descricao_item
FROM m"""


TIME_DIMENSION_SQL_BODY = f"""WITH d AS (SELECT {date_sql('data_texto')} AS data, row_ord FROM silver_ledger),
m AS (SELECT data, min(row_ord) AS first_seen FROM d WHERE data IS NOT NULL GROUP BY data)
SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS sk_tempo, data,
       CAST(year(data) AS BIGINT) AS ano, CAST(month(data) AS BIGINT) AS mes,
       CAST(day(data) AS BIGINT) AS dia, CAST(quarter(data) AS BIGINT) AS trimestre,
       CAST(isodow(data) AS BIGINT) AS dia_semana, monthname(data) AS nome_mes,
       dayname(data) AS nome_dia_semana
FROM m"""


def fact_sql(as_of: str) -> str:
    """The fact, with every dimension rebuilt inline."""
    dims = {
        "sk_instituicao": label_dimension_sql("instituicao", "sk_instituicao", "instituicao", None),
        "sk_tipo_lancamento": label_dimension_sql("tipo", "sk_tipo_lancamento", "tipo_lancamento", "Não Informado"),
        "sk_conta": label_dimension_sql("conta", "sk_conta", "conta", "Não Informado"),
        "sk_centro_custo": label_dimension_sql("centro_custo", "sk_centro_custo", "centro_custo", "Não Alocado"),
        "sk_forma_pagamento": label_dimension_sql("forma_pagamento", "sk_forma_pagamento", "forma_pagamento", "Não Informado"),
        "sk_fornecedor": label_dimension_sql("fornecedor", "sk_fornecedor", "fornecedor", "Não Informado"),
    }
    return f"""WITH
d_inst AS ({dims['sk_instituicao']}),
d_tipo AS ({dims['sk_tipo_lancamento']}),
d_conta AS ({dims['sk_conta']}),
d_cc AS ({dims['sk_centro_custo']}),
d_fp AS ({dims['sk_forma_pagamento']}),
d_forn AS ({dims['sk_fornecedor']}),
d_cat AS ({category_dimension_sql('arg_min')}),
d_tempo AS ({TIME_DIMENSION_SQL_BODY}),
s AS (
  SELECT row_ord, {date_sql('data_texto')} AS data, {amount_sql('valor_texto')} AS valor,
         instituicao, {default_sql('tipo', 'Não Informado')} AS tipo_lancamento,
         {default_sql('conta', 'Não Informado')} AS conta,
         {default_sql('centro_custo', 'Não Alocado')} AS centro_custo,
         {default_sql('forma_pagamento', 'Não Informado')} AS forma_pagamento,
         {default_sql('fornecedor', 'Não Informado')} AS fornecedor,
         {default_sql('codigo_item', 'NAO_ALOCADO')} AS fk_categoria,
         historico, numero_documento
  FROM silver_ledger)
SELECT s.data, d_inst.sk_instituicao, d_tipo.sk_tipo_lancamento, d_cat.sk_categoria, s.fk_categoria,
       d_conta.sk_conta, d_cc.sk_centro_custo, d_fp.sk_forma_pagamento, d_forn.sk_fornecedor,
       d_tempo.sk_tempo, s.valor, s.historico, s.numero_documento,
       TIMESTAMP '{as_of}' AS data_hora_coleta, s.row_ord
FROM s
LEFT JOIN d_inst USING (instituicao)
LEFT JOIN d_tipo USING (tipo_lancamento)
LEFT JOIN d_conta USING (conta)
LEFT JOIN d_cc USING (centro_custo)
LEFT JOIN d_fp USING (forma_pagamento)
LEFT JOIN d_forn USING (fornecedor)
LEFT JOIN d_cat USING (fk_categoria)
LEFT JOIN d_tempo ON d_tempo.data = s.data"""
