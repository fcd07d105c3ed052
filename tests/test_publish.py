"""Catalog publishing: write and create modes, schema evolution, layer status."""

from __future__ import annotations

import collections

import pytest

from cashlake.jobs import publish as jobs
from cashlake.jobs.ledger import AS_OF, silver
from cashlake.operators.facts import build_fact
from cashlake.sources.catalog import TableMissing, TableNotEmpty, conform_types, ensure_database, publish_table
from ledger_tables import SF, duck


def test_modes_sequence(spark):
    df = jobs.publish_table_job(spark, SF)
    n = duck(SF).sql("SELECT count(DISTINCT coalesce(nullif(forma_pagamento, ''), 'x')) FROM silver_ledger").fetchall()[0][0]
    counts = collections.Counter(tuple(r) for r in df.collect())
    assert len(counts) == n and set(counts.values()) == {3}


def test_each_mode_reports_counts_and_refusals(spark):
    ensure_database(spark, "modes_test")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    with pytest.raises(TableMissing):
        publish_table(spark, df, "modes_test.t", "truncate", "never")
    assert not spark.catalog.tableExists("modes_test.t")
    assert publish_table(spark, df, "modes_test.t", "truncate") == 2
    assert publish_table(spark, df, "modes_test.t", "append") == 4
    assert publish_table(spark, df, "modes_test.t", "bogus") == 6
    with pytest.raises(TableNotEmpty):
        publish_table(spark, df, "modes_test.t", "empty")
    assert publish_table(spark, df, "modes_test.t", "truncate") == 2
    assert publish_table(spark, df, "modes_test.t", "truncate") == 2


def test_evolve_schema_keeps_old_rows(spark):
    df = jobs.evolve_schema_job(spark, SF)
    n = duck(SF).sql("SELECT count(*) FROM silver_ledger").fetchall()[0][0]
    assert df.count() == 2 * n
    assert df.columns[-2:] == ["numero_documento", "data_hora_coleta"]
    assert df.where("data_hora_coleta IS NULL").count() == n


def test_conform_types(spark):
    df = jobs.conform_types_job(spark, SF)
    types = dict(df.dtypes)
    assert types["valor"] == "string" and types["sk_fornecedor"] == "bigint"
    values = {r.valor for r in df.select("valor").limit(2000).collect()}
    assert all(v is None or ("." in v and len(v.split(".")[1]) == 2) for v in values)


def test_publish_layer_and_resume(spark):
    status = jobs.publish_layer_job(spark, SF).collect()
    assert len(status) == 9 and {r.status for r in status} == {"loaded"}
    fact = jobs.resume_from_silver(spark, SF)
    expected = conform_types(build_fact(silver(spark, SF), AS_OF))
    assert sorted(map(tuple, fact.select(*expected.columns).collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)


def test_publish_layer_error_modes(spark):
    from pyspark.sql import functions as F

    from cashlake.plans.publish import publish_layer

    good = spark.createDataFrame([(1, "a")], "k bigint, v string")
    # A table whose rows fail to compute, made up for the test.
    bad = good.withColumn("v", F.raise_error(F.lit("broken input")))
    status = {r.tabela_destino: (r.status, r.linhas_carregadas)
              for r in publish_layer(spark, {"t_ok": good, "t_bad": bad, "t_ok2": good}, "errors_test").collect()}
    assert status == {"errors_test.t_ok_rpa": ("loaded", 1), "errors_test.t_bad_rpa": ("failed", None),
                      "errors_test.t_ok2_rpa": ("loaded", 1)}
    with pytest.raises(Exception):
        publish_layer(spark, {"t_bad": bad}, "errors_test", on_error="stop")


def test_pipeline_stops_at_the_first_failing_layer(spark, tmp_path):
    from cashlake.plans.pipeline import run_pipeline
    from cashlake.sources.tables import read_table

    listing, sources, raw = (read_table(spark, SF, n) for n in ("landed_objects", "portal_sources", "export_contents"))
    report = run_pipeline(spark, listing, sources, raw, str(tmp_path / "empty-lake"), AS_OF, start_layer="gold").collect()
    assert [(r.camada, r.linhas, r.status) for r in report] == [("gold", None, "failed")]


def test_resume_ignores_a_partly_written_older_layer(spark, tmp_path):
    from pyspark.sql import functions as F

    from cashlake.operators.dimensions import build_dimension
    from cashlake.plans.gold import GOLD_DIR, silver_to_gold
    from cashlake.plans.publish import resume_from_silver
    from cashlake.sources.layers import write_table

    lake = str(tmp_path / "lake")
    ledger_rows = silver(spark, SF)
    older = ledger_rows.where(F.col("row_ord") % 3 == 0)
    silver_to_gold(spark, older, lake, AS_OF)
    # A stopped run that wrote only two tables of a new version, made up for the test.
    partial = f"{lake}/{GOLD_DIR}/v=partial"
    write_table(build_dimension(older, "dim_fornecedor"), f"{partial}/dim_fornecedor")
    write_table(build_dimension(older, "dim_conta"), f"{partial}/dim_conta")
    fact = resume_from_silver(spark, ledger_rows, lake, AS_OF, "resume_test")
    expected = conform_types(build_fact(ledger_rows, AS_OF))
    assert sorted(map(tuple, fact.select(*expected.columns).collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)
    suppliers = spark.table("resume_test.dim_fornecedor_rpa")
    assert fact.join(suppliers, "sk_fornecedor", "left_anti").count() == 0
