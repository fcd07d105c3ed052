"""Ledger jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cashlake.jobs import ledger
from ledger_tables import ODD, SF, assert_same_rows

CASES = [
    ("parse_dates", ledger.PARSE_DATES_SQL),
    ("parse_amounts", ledger.PARSE_AMOUNTS_SQL),
    ("dim_instituicao", ledger.DIM_INSTITUICAO_SQL),
    ("dim_tipo_lancamento", ledger.DIM_TIPO_LANCAMENTO_SQL),
    ("dim_conta", ledger.DIM_CONTA_SQL),
    ("dim_centro_custo", ledger.DIM_CENTRO_CUSTO_SQL),
    ("dim_forma_pagamento", ledger.DIM_FORMA_PAGAMENTO_SQL),
    ("dim_fornecedor", ledger.DIM_FORNECEDOR_SQL),
    ("dim_origem", ledger.DIM_ORIGEM_SQL),
    ("dim_pessoa_lancamento", ledger.DIM_PESSOA_LANCAMENTO_SQL),
    ("dim_categoria", ledger.DIM_CATEGORIA_SQL),
    ("dim_categoria_type1", ledger.DIM_CATEGORIA_TYPE1_SQL),
    ("dim_tempo", ledger.DIM_TEMPO_SQL),
    ("build_fact", ledger.BUILD_FACT_SQL),
    ("top_suppliers", ledger.TOP_SUPPLIERS_SQL),
    ("entries_per_institution", ledger.ENTRIES_PER_INSTITUTION_SQL),
]


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, name, query):
    assert_same_rows(getattr(ledger, name)(spark, tables_dir), tables_dir, query)
