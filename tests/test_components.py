"""Connected components against a plain search, by one task and by many."""

import random

import pytest

from cashlake.operators import components


def groups(edges: list[tuple]) -> dict:
    """Each node with the smallest that it is connected with."""
    near: dict = {}
    for a, b in edges:
        if a != b and None not in (a, b):
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("kind", ["long", "string"])
@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 60])
def test_components_match_a_plain_search(spark, monkeypatch, kind, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    draw = random.Random(3)
    edges = [(draw.randrange(-200, 200), draw.randrange(-200, 200)) for _ in range(150)] + [(7, None), (9, 9)]
    edges += [(k, k + 1) for k in range(1000, 1060)] * 2
    if kind == "string":
        edges = [tuple(None if x is None else f"é{x}" for x in edge) for edge in edges]
    got = components.connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}").repartition(5)).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == groups(edges)


def test_a_small_graph_takes_two_steps(spark, monkeypatch):
    """A chain, which takes many rounds when each only looks at a node's neighbours."""
    steps, store = [], components.checkpoint
    monkeypatch.setattr(components, "checkpoint", lambda df: steps.append(1) or store(df))
    chain = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in components.connected_components(chain).collect()} == {0}
    assert len(steps) == 2
