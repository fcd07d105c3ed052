"""Values must match as a whole, and exports keep carriage returns and blank lines apart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cashlake.functions.parsing import parse_amount, parse_entry_date
from cashlake.operators.components import connected_components
from cashlake.sources.exports import read_ledger_csv


def test_values_with_a_trailing_line_break_do_not_parse(spark):
    ends = ["", "\n", "\r", "\r\n"]
    df = spark.createDataFrame([(e, f"05/01/2025{e}", f"2025-01-05{e}", f"12,50{e}") for e in ends], "e string, d string, i string, a string")
    got = {r.e: (r.d, r.i, r.a) for r in df.select(
        "e", parse_entry_date("d").alias("d"), parse_entry_date("i").alias("i"), parse_amount("a").alias("a")).collect()}
    day = dt.datetime(2025, 1, 5)
    assert got == {e: (day, day, Decimal("12.50")) if not e else (None, None, None) for e in ends}


def test_lone_carriage_returns_are_text_and_leading_blank_lines_are_skipped(spark):
    # Made-up export: blank lines first, then a cell with a carriage return inside.
    text = "\r\n\nData;Tipo;Valor\r\n02/01/2025;En\rtrada;2,00\r\n\n03/01/2025;Saida;3,00\r"
    df = spark.createDataFrame([(1, bytearray(text.encode()))], "object_id long, content binary")
    got = [(r.linha, r.data_texto, r.tipo, r.valor_texto) for r in read_ledger_csv(df).orderBy("linha").collect()]
    assert got == [(1, "02/01/2025", "En\rtrada", "2,00"), (2, "03/01/2025", "Saida", "3,00\r")]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(900, 901), (901, 900), (905, 905)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain.unionByName(apart)).collect()}
    assert got == {n: 0 for n in range(301)} | {900: 900, 901: 900}
