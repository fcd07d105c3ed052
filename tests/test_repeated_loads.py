"""Loads that stop in the middle and are run again."""

from __future__ import annotations

import uuid

import pytest

from cashlake.sources import catalog


@pytest.fixture
def table(spark):
    catalog.ensure_database(spark, "repeated_loads")
    return f"repeated_loads.t_{uuid.uuid4().hex[:8]}"


def test_a_repeated_load_adds_nothing(spark, table):
    rows = spark.range(5)
    assert catalog.publish_table(spark, rows, table, load_id="day-1") == 5
    assert catalog.publish_table(spark, rows, table, load_id="day-1") == 5
    assert catalog.publish_table(spark, rows, table, load_id="day-2") == 10
    assert catalog.publish_table(spark, rows, table) == 15


@pytest.mark.parametrize("stop", ["before the rows are added", "after"])
def test_a_load_that_stopped_is_completed_once(spark, table, monkeypatch, stop):
    rows, note = spark.range(5), catalog._note_load
    catalog.publish_table(spark, rows, table)

    def interrupted(spark, table, load_id, state):
        if (state == catalog.DONE) == (stop == "after"):
            if stop != "after":
                note(spark, table, load_id, state)
            raise KeyboardInterrupt
        note(spark, table, load_id, state)

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "_note_load", interrupted)
        with pytest.raises(KeyboardInterrupt):
            catalog.publish_table(spark, rows, table, load_id="x")
    for _ in range(2):
        assert catalog.publish_table(spark, rows, table, load_id="x") == 10
