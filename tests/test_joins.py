"""Lookups with heavy keys, and the fact built through them."""

from __future__ import annotations

from ledger_tables import SF, rows_of_spark

from cashlake.jobs.ledger import AS_OF, silver
from cashlake.operators import joins
from cashlake.operators.facts import build_fact


def test_heavy_keys_are_joined_like_the_others(spark):
    rows = [("heavy", k) for k in range(900)] + [(None, k) for k in range(50)] + [(f"k{k}", k) for k in range(300)]
    df = spark.createDataFrame(rows, "label string, row int")
    lookup = spark.createDataFrame([("heavy", 1), *[(f"k{k}", k) for k in range(0, 300, 2)]], "label string, key int")
    assert {r.label for r in joins.heavy_keys(df, "label").collect()} == {"heavy", None}
    assert rows_of_spark(joins.lookup_left_join(df, lookup, "label", max_rows=10)) == rows_of_spark(df.join(lookup, "label", "left"))
    assert joins.lookup_left_join(df.limit(0), lookup, "label", max_rows=10).count() == 0


def test_a_fact_with_a_large_supplier_dimension_is_the_same(spark, monkeypatch):
    ledger = silver(spark, SF)
    want = rows_of_spark(build_fact(ledger, AS_OF))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 5)
    assert rows_of_spark(build_fact(ledger, AS_OF)) == want
