"""Edge cases of the column functions and small operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cashlake.functions.parsing import day_difference_floor, parse_amount, parse_entry_date
from cashlake.functions.paths import file_stem, table_name_from_stem, timestamp_from_stem
from cashlake.operators.dimensions import build_category_dimension, build_label_dimension, calendar_attributes
from cashlake.operators.manifest import freshness_check, latest_file_per_source


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_dates_and_calendar(spark):
    values = ["05/01/2025", "5/1/2025", "31/02/2025", "", None, "2025-13-01", "05/01/2025 14:30:00",
              "2025-01-05", "1/10/2024 24:00:00", "005/01/2025", "2025-1-5", " 05/01/2025"]
    df = one_column(spark, values).select("v", parse_entry_date("v").alias("d"))
    got = {r.v: r.d for r in df.collect()}
    assert got["05/01/2025"] == got["5/1/2025"] == got["2025-01-05"] == dt.datetime(2025, 1, 5)
    assert got["05/01/2025 14:30:00"] == dt.datetime(2025, 1, 5, 14, 30)
    for bad in ("31/02/2025", "", None, "2025-13-01", "1/10/2024 24:00:00", "005/01/2025", "2025-1-5", " 05/01/2025"):
        assert got[bad] is None, bad
    cal = df.where(F.col("v") == "5/1/2025").select(*calendar_attributes(F.col("d"))).first()
    assert (cal.ano, cal.mes, cal.dia, cal.trimestre, cal.dia_semana) == (2025, 1, 5, 1, 7)
    assert (cal.nome_mes, cal.nome_dia_semana) == ("January", "Sunday")


def test_amounts(spark):
    values = ["1.234,56", "-1.234,56", "12.50", "", "abc", "R$ 10,00", "0,5", "1,234", "-0,01", None]
    got = {r.v: r.a for r in one_column(spark, values).select("v", parse_amount("v").alias("a")).collect()}
    assert got["1.234,56"] == Decimal("1234.56") and got["-1.234,56"] == Decimal("-1234.56")
    assert got["12.50"] == Decimal("1250.00") and got["0,5"] == Decimal("0.50") and got["-0,01"] == Decimal("-0.01")
    for bad in ("", "abc", "R$ 10,00", "1,234", None):
        assert got[bad] is None


def test_file_names(spark):
    names = ["gold/gold_rpa/20250101_120000_dim_x_rpa.parquet", "gold/gold_rpa/x_20250101120000.parquet",
             "gold/gold_rpa/20250101_256000_dim_conta_rpa.parquet", "gold/gold_rpa/dim_x.parquet",
             "gold/gold_rpa/20250101.parquet", "gold/gold_rpa/20250101_2fa.parquet", "gold/gold_rpa/_rpa.parquet"]
    df = one_column(spark, names).select("v", file_stem(F.col("v")).alias("stem"))
    df = df.select("v", "stem", table_name_from_stem(F.col("stem")).alias("t"), timestamp_from_stem(F.col("stem")).alias("ts"))
    got = {r.v.split("/")[-1]: (r.t, r.ts) for r in df.collect()}
    noon, midnight = dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1)
    assert got["20250101_120000_dim_x_rpa.parquet"] == ("dim_x", noon)
    assert got["x_20250101120000.parquet"] == ("x_20250101120000", noon)
    assert got["20250101_256000_dim_conta_rpa.parquet"] == ("dim_conta", midnight)
    assert got["dim_x.parquet"] == ("dim_x", None)
    assert got["20250101.parquet"] == ("20250101", midnight)
    assert got["20250101_2fa.parquet"][0] == "fa"
    assert got["_rpa.parquet"][0] == "_rpa"


def test_first_seen_keys_and_category_labels(spark):
    rows = [(1, "b", "1.1", "x"), (2, "a", "1.1", "y"), (3, "b", "", "z"), (4, "c", "2.1", "w"), (5, "", "", "v")]
    df = spark.createDataFrame(rows, "row_ord bigint, fornecedor string, codigo_item string, descricao_item string")
    df = df.withColumns({"codigo_categoria": F.lit("1"), "descricao_categoria": F.lit("c")})
    suppliers = {r.fornecedor: r.sk_fornecedor for r in build_label_dimension(df, "dim_fornecedor").collect()}
    assert suppliers == {"b": 1, "a": 2, "c": 3, "Não Informado": 4}
    categories = {r.codigo_item: (r.sk_categoria, r.descricao_item) for r in build_category_dimension(df).collect()}
    assert categories == {"1.1": (1, "x"), "NAO_ALOCADO": (2, "z"), "2.1": (3, "w")}


def test_dense_keys_are_gapless_across_ranges(spark):
    from cashlake.operators.keys import dense_keys

    members = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("pos"), F.col("id").alias("m"))
    keyed = dense_keys(members, "pos", "k", ranges=13).collect()
    by_pos = sorted(keyed, key=lambda r: r.pos)
    assert [r.k for r in by_pos] == list(range(1, 5001))


def test_latest_file_ties_and_freshness_floor(spark):
    t = dt.datetime(2025, 5, 1)
    listing = spark.createDataFrame([
        (1, "bronze/a/new.csv", 0, t + dt.timedelta(days=1), t),
        (2, "bronze/a/b.csv", 10, t, t),
        (3, "bronze/a/a.csv", 10, t, t),
        (4, "bronze/a/sub/x.csv", 10, t + dt.timedelta(days=9), t),
        (5, "gold/gold_rpa/dim_x.parquet", 10, None, dt.datetime(2026, 1, 2, 0, 0, 1)),
        (6, "gold/gold_rpa/dim_y.parquet", 10, None, dt.datetime(2026, 1, 2)),
    ], "object_id bigint, path string, size_bytes bigint, created_at timestamp_ntz, updated_at timestamp_ntz")
    chosen = latest_file_per_source(listing).collect()
    assert [(r.source, r.path) for r in chosen] == [("a", "bronze/a/a.csv")]
    ages = {r.tabela: (r.idade_dias, r.desatualizada) for r in freshness_check(listing, dt.datetime(2026, 1, 10)).collect()}
    assert ages == {"dim_x": (7, False), "dim_y": (8, True)}


def test_day_difference_floor(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 2, 1)),
                                (dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 10, 12))], "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(day_difference_floor(F.col("b"), F.col("a")).alias("d")).collect()] == [7, -1]


def test_exact_median_over_ranges_matches_python(spark):
    import random
    import statistics

    from cashlake.operators.analytics import exact_median

    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3001)]
    rows += [("even", float(x)) for x in (5, 1, 9, 3)] + [("one", 4.0)] + [("same", 2.0)] * 6
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.m, r._n) for r in exact_median(df, ["g"], "x", "m", ranges=7).collect()}
    for group in ("hot", "even", "one", "same"):
        xs = [x for g, x in rows if g == group]
        assert got[group] == (statistics.median(xs), len(xs))
