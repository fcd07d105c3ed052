"""Published tables change together, forwards and back."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from cashlake.plans import publish
from cashlake.sources import releases
from cashlake.sources.catalog import PublishError, publish_table

NAMES = ["a", "b", "c"]


def layer(spark, run):
    return {name: spark.range(k + run).select("id", F.lit(run).alias("run")) for k, name in enumerate(NAMES, 1)}


def seen(spark, database):
    """The run that each table shows, and its rows."""
    return {name: (spark.table(f"{database}.{name}_rpa").agg(F.max("run")).first()[0], spark.table(f"{database}.{name}_rpa").count())
            for name in NAMES}


def test_readers_see_one_run_at_every_statement(spark, monkeypatch):
    database, states = f"releases_{uuid.uuid4().hex[:8]}", []
    first = publish.store_layer(spark, layer(spark, 1), database)
    publish.show_release(spark, first, NAMES, database)
    assert seen(spark, database) == {"a": (1, 2), "b": (1, 3), "c": (1, 4)}
    assert spark.table(f"{database}.a_rpa").columns == ["id", "run"]
    sql = type(spark).sql

    def watched(session, *args, **kwargs):
        states.append({run for run, _ in seen(spark, database).values()})
        return sql(session, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", watched)
    publish.replace_layer(spark, layer(spark, 2), database)
    states.append({run for run, _ in seen(spark, database).values()})
    assert states[0] == {1} and states[-1] == {2} and all(len(s) == 1 for s in states)
    monkeypatch.undo()
    for _ in range(2):  # the second time changes nothing
        publish.show_release(spark, first, NAMES, database)
        assert seen(spark, database) == {"a": (1, 2), "b": (1, 3), "c": (1, 4)}
    report = {(r.tabela_destino, r.vigente): (r.linhas, r.linhas_lidas) for r in publish.release_report(spark, NAMES, database).collect()}
    assert report[f"{database}.b_rpa", True] == (3, 3) and report[f"{database}.b_rpa", False] == (4, None) and len(report) == 6


def test_plain_tables_and_releases_replace_each_other(spark):
    database = f"releases_{uuid.uuid4().hex[:8]}"
    publish.publish_layer(spark, layer(spark, 5), database)
    publish.replace_layer(spark, layer(spark, 6), database)
    assert {run for run, _ in seen(spark, database).values()} == {6}
    with pytest.raises(PublishError):
        publish_table(spark, spark.range(1), f"{database}.a_rpa")
    publish.publish_layer(spark, layer(spark, 7), database)
    assert {run for run, _ in seen(spark, database).values()} == {7}
    publish.replace_layer(spark, layer(spark, 8) | {"a": layer(spark, 8)["a"].withColumn("more", F.lit("x"))}, database)
    assert {run for run, _ in seen(spark, database).values()} == {8} and spark.table(f"{database}.a_rpa").columns == ["id", "run", "more"]
    assert releases.current_release(spark, database)
