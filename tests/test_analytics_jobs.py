"""Analytics jobs: reference SQL where the answer is exact, brute force or accuracy
bounds where it is not."""

from __future__ import annotations

import collections
import math
import random

import pytest

from cashlake.jobs import analytics
from cashlake.operators import analytics as operators
from ledger_tables import ODD, SF, assert_same_rows, duck

EXACT = ["supplier_name_variants", "possible_double_postings", "amount_outliers",
         "recurring_payments", "approx_heavy_suppliers"]


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_job_matches_reference_sql(spark, tables_dir, name):
    assert_same_rows(getattr(analytics, name)(spark, tables_dir), tables_dir,
                     getattr(analytics, name.upper() + "_SQL"))


def _edit_distance_at_most_one(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_entity_resolution_matches_brute_force(spark):
    import re

    con = duck(SF)
    labels = [r[0] for r in con.sql("SELECT DISTINCT fornecedor FROM silver_ledger WHERE fornecedor <> ''").fetchall()]
    key = {l: re.sub(r"\.$", "", re.sub(r"\s+", " ", l.strip())).lower() for l in labels}
    parent = {l: l for l in labels}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(labels):
        for b in labels[i + 1:]:
            ka, kb = key[a], key[b]
            if ka == kb or (len(ka) >= 10 and len(kb) >= 10 and _edit_distance_at_most_one(ka, kb)):
                parent[find(a)] = find(b)
    groups = collections.defaultdict(list)
    for l in labels:
        groups[find(l)].append(l)
    want = {l: (min(g), len(g)) for g in groups.values() for l in g}
    got = {r.fornecedor: (r.grupo, r.tamanho) for r in analytics.supplier_entity_resolution(spark, SF).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(spark):
    exact = dict(duck(SF).sql("SELECT instituicao, count(DISTINCT nullif(fornecedor, '')) FROM silver_ledger GROUP BY 1").fetchall())
    got = {r.instituicao: r.fornecedores for r in analytics.approx_distinct_suppliers(spark, SF).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_error(spark):
    from cashlake.jobs.sql_parts import amount_sql

    rows = duck(SF).sql(f"""SELECT coalesce(nullif(codigo_categoria, ''), 'NAO_ALOCADO'), abs({amount_sql('valor_texto')})
        FROM silver_ledger WHERE tipo = 'Saida' AND {amount_sql('valor_texto')} IS NOT NULL""").fetchall()
    by_code = collections.defaultdict(list)
    for code, x in rows:
        by_code[code].append(float(x))
    got = {r.codigo_categoria: r for r in analytics.approx_amount_quantiles(spark, SF).collect()}
    assert set(got) == set(by_code)
    for code, xs in by_code.items():
        xs.sort()
        n = len(xs)
        assert got[code].saidas == n
        for q, value in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            lo = xs[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo - 1e-6 <= value <= hi + 1e-6


def test_audit_sample_is_repeatable_and_covers_every_institution(spark):
    first = sorted(tuple(r) for r in analytics.audit_sample(spark, SF).collect())
    again = sorted(tuple(r) for r in analytics.audit_sample(spark, SF).repartition(3).collect())
    assert first == again
    counts = dict(duck(SF).sql("SELECT instituicao, count(*) FROM silver_ledger GROUP BY 1").fetchall())
    drawn = collections.Counter(r[1] for r in first)
    assert set(drawn) == set(counts)
    assert len({r[0] for r in first}) == len(first)
    total = sum(counts.values())
    assert abs(len(first) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + len(counts)


def test_suggested_codes_reach_holdout_accuracy(spark):
    truth = dict(duck(SF).sql("SELECT row_ord, codigo_item FROM silver_ledger WHERE codigo_item <> '' AND row_ord % 10 = 0").fetchall())
    unlabelled = duck(SF).sql("SELECT count(*) FROM silver_ledger WHERE codigo_item = ''").fetchall()[0][0]
    got = {r.row_ord: r for r in analytics.suggest_item_codes(spark, SF).collect()}
    assert len(got) == len(truth) + unlabelled
    hits = sum(got[k].codigo_sugerido == v for k, v in truth.items())
    assert hits >= 0.8 * len(truth)
    assert all(0 <= r.confianca <= 1 for r in got.values())


def test_forecast_has_three_months_per_institution(spark):
    rows = analytics.forecast_monthly_net_flow(spark, SF).collect()
    per = collections.Counter(r.instituicao for r in rows)
    assert per and all(v == 3 for v in per.values())


def _shuffled_rows(plan) -> int:
    """Rows written by the exchanges of an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_rows(plan.children().apply(k)) for k in range(plan.children().size()))


def test_only_possible_double_postings_are_shuffled_whole(spark):
    """Made-up postings: 3,000 with amounts of their own, and some with the same amount within a month."""
    draw = random.Random(6)
    rows = [(k, "A", "S", f"{k + 1},00", str(k), "Saida", "05/03/2024") for k in range(3000)]
    rows += [(k, "A", "S", "0,50", str(k % 7), "Saida", f"{draw.randrange(1, 31):02}/04/2024") for k in range(3000, 3040)]
    silver = spark.createDataFrame(rows, "row_ord long, instituicao string, fornecedor string, valor_texto string, "
                                         "numero_documento string, tipo string, data_texto string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with a large ledger
    try:
        pairs = operators.possible_double_postings(silver)
        got = sorted((r.row_ord_a, r.row_ord_b, r.dias) for r in pairs.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dated = [(r[0], int(r[6][:2]), r[4]) for r in rows[3000:]]
    assert got == [(a, b, abs(x - y)) for a, x, m in dated for b, y, n in dated if a < b and abs(x - y) <= 3 and m != n]
    assert 40 <= _shuffled_rows(pairs._jdf.queryExecution().executedPlan()) <= 3 * 40
