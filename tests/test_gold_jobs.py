"""Modelling jobs and checks against their reference SQL, and the run's written tables."""

from __future__ import annotations

import pytest

from cashlake.jobs import gold, ledger
from ledger_tables import ODD, SF, assert_same_rows, rows_of_sql

NAMES = ["batch_summary", "null_key_profile", "unparsed_values_report", "duplicate_entries",
         "reconcile_amounts", "preview_fact", "referential_integrity_check", "merge_dimension_members"]


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables_dir, name):
    assert_same_rows(getattr(gold, name)(spark, tables_dir), tables_dir, getattr(gold, name.upper() + "_SQL"))


def test_silver_to_gold_writes_nine_tables_and_manifest(spark):
    stats = {r.tabela: r for r in gold.silver_to_gold(spark, SF).collect()}
    assert len(stats) == 9
    silver_rows = rows_of_sql(SF, "SELECT count(*) FROM silver_ledger")[0][0]
    assert stats["fato_fluxo_caixa"].num_linhas == silver_rows
    for name in ("dim_fornecedor", "dim_tempo", "dim_categoria"):
        want = rows_of_sql(SF, f"SELECT count(*) FROM ({getattr(ledger, name.upper() + '_SQL')})")[0][0]
        assert stats[name].num_linhas == want
    assert stats["fato_fluxo_caixa"].colunas[-1] == "row_ord"
    manifest = gold.table_manifest(spark, SF).first()
    assert manifest.data_processamento == "2026-01-10T00:00:00"
    assert manifest.fato.num_linhas == silver_rows
    assert set(manifest.dimensoes) == set(stats) - {"fato_fluxo_caixa"}


def test_empty_ledger_writes_nothing(spark, tmp_path):
    from cashlake.plans.gold import EmptyFact, silver_to_gold

    empty = spark.read.parquet(f"{SF}/silver_ledger.parquet").limit(0)
    with pytest.raises(EmptyFact):
        silver_to_gold(spark, empty, str(tmp_path / "lake"), ledger.AS_OF)
    assert not (tmp_path / "lake").exists()


def test_integrity_checks_catch_broken_schemas(spark):
    from pyspark.sql import functions as F

    from cashlake.operators.dimensions import build_star_dimensions
    from cashlake.operators.facts import build_fact
    from cashlake.operators.quality import referential_integrity_check

    ledger_rows = spark.read.parquet(f"{SF}/silver_ledger.parquet")
    dims = build_star_dimensions(ledger_rows)
    fact = build_fact(ledger_rows, ledger.AS_OF, dims)
    broken = dict(dims)
    broken["dim_conta"] = dims["dim_conta"].where("sk_conta <> 1")
    broken["dim_tipo_lancamento"] = dims["dim_tipo_lancamento"].unionByName(dims["dim_tipo_lancamento"].limit(1))
    short_fact = fact.where(F.col("row_ord") != fact.agg(F.min("row_ord")).scalar())
    result = {r.verificacao: (r.violacoes, r.resultado)
              for r in referential_integrity_check(ledger_rows, short_fact, broken).collect()}
    accounts_one = short_fact.where("sk_conta = 1").count()
    assert result["fk_conta"] == (accounts_one, "FAIL")
    assert result["pk_tipo_lancamento"][1] == "FAIL"
    assert result["linhas_fato"] == (1, "FAIL")
    assert result["fk_fornecedor"] == (0, "PASS")
    assert len(result) == 18
