"""Tracing, restated months, and profiles and previews of the modelled tables."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from cashlake.jobs import gold, publish
from cashlake.operators.dimensions import STAR_DIMENSIONS
from cashlake.operators.quality import profile_table
from cashlake.plans.publish import publish_latest_versions, replace_layer
from ledger_tables import ODD
from export_oracle import decode


def test_profile_compares_numbers_by_value_and_text_exactly(spark):
    rows = spark.createDataFrame([(9, "b", "2.50"), (10, "B", "10.00"), (10, "b ", None), (None, None, "0.50")], "n long, t string, v string")
    got = {r.coluna: tuple(r)[2:] for r in profile_table(rows.selectExpr("n", "t", "cast(v as decimal(18,2)) valor"), "x").collect()}
    assert got == {"n": (1, 4, 1, 2, "9", "10", None), "t": (2, 4, 1, 3, "B", "b ", None), "valor": (3, 4, 1, 3, "0.50", "10.00", 13 / 3)}
    empty = profile_table(rows.where("n < 0"), "x").collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, 0, None, None, None)] * 3


def test_stored_profile_covers_every_column(spark):
    profile = gold.profile_star_schema(spark, ODD).collect()
    ledger = pq.read_table(f"{ODD}/silver_ledger.parquet").to_pylist()
    fact = {r.coluna: r for r in profile if r.tabela == "fato_fluxo_caixa"}
    assert len({r.tabela for r in profile}) == 9 and {r.linhas for r in fact.values()} == {len(ledger)}
    assert fact["row_ord"].distintos == len({r["row_ord"] for r in ledger})
    assert fact["data_hora_coleta"].minimo == "2026-01-10 00:00:00"


def test_preview_shows_all_members_in_order(spark):
    got = publish.preview_dimensions(spark, ODD).collect()
    assert [(r.tabela, r.chave) for r in got] == sorted((r.tabela, r.chave) for r in got)
    assert {r.tabela for r in got} == set(STAR_DIMENSIONS)
    names = {r["instituicao"] for r in pq.read_table(f"{ODD}/silver_ledger.parquet").to_pylist()}
    assert names - {""} <= {r.valores[0] for r in got if r.tabela == "dim_instituicao"}


def test_newest_stored_version_is_published_beside_an_unreadable_table(spark, tmp_path):
    for name, rows in (("20250101_000000_dim_a_rpa", 3), ("20250102_000000_dim_a_rpa", 2)):
        spark.range(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    (tmp_path / "20250101_000000_dim_b_rpa.parquet").write_text("not a table")
    for _ in range(2):
        got = publish_latest_versions(spark, str(tmp_path), "test_versions").collect()
        assert sorted(map(tuple, got)) == [("test_versions.dim_a_rpa", "20250102_000000_dim_a_rpa.parquet", "loaded", 2),
                                           ("test_versions.dim_b_rpa", "20250101_000000_dim_b_rpa.parquet", "failed", None)]
    (tmp_path / "empty").mkdir()
    assert publish_latest_versions(spark, str(tmp_path / "empty"), "test_versions").count() == 0


def test_failed_replacement_leaves_every_published_table(spark):
    replace_layer(spark, {"a": spark.range(2), "b": spark.range(3)}, "test_together")
    bad = spark.range(4).selectExpr("raise_error('made to fail')")
    with pytest.raises(Exception, match="made to fail"):
        replace_layer(spark, {"a": spark.range(5), "b": bad}, "test_together")
    assert [spark.table(f"test_together.{t}_rpa").count() for t in "ab"] == [2, 3]
    replace_layer(spark, {"a": spark.range(5), "b": spark.range(6).selectExpr("id", "'x' AS more")}, "test_together")
    assert [(spark.table(f"test_together.{t}_rpa").count(), len(spark.table(f"test_together.{t}_rpa").columns)) for t in "ab"] == [(5, 1), (6, 2)]
