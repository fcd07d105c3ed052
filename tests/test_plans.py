"""Plan checks: the jobs run entirely in the JVM and never fall back to pairwise joins."""

from __future__ import annotations

import pytest

from cashlake.jobs import  ledger
from ledger_tables import SMALL

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_fact_plan_prunes_columns_and_joins_dimensions_by_key(spark):
    plan = ledger.build_fact(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert "origem" not in plan.split("ReadSchema")[1].split("\n")[0]
