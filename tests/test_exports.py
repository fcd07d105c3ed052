"""The JVM-side export parser against a plain-Python reading of the same bytes."""

from __future__ import annotations

import pytest

from cashlake.sources.exports import decode_exports, read_ledger_csv
from cashlake.sources.tables import read_table
from ledger_tables import ODD, SF, SMALL
from export_oracle import contents, decode, ledger_lines


@pytest.mark.parametrize("tables_dir", [SMALL, SF, ODD], ids=["sf0.001", "sf0.01", "odd"])
def test_read_ledger_csv_matches_python_csv(spark, tables_dir):
    got = sorted(tuple(r) for r in read_ledger_csv(read_table(spark, tables_dir, "export_contents")).collect())
    want = sorted(ledger_lines(tables_dir))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
def test_decode_matches_python_codecs(spark, tables_dir):
    got = {r.object_id: (r.encoding, r.bom, r.texto)
           for r in decode_exports(read_table(spark, tables_dir, "export_contents")).collect()}
    want = {oid: decode(content) for oid, content in contents(tables_dir)}
    assert got == want


def test_quotes_separators_and_short_long_lines(spark):
    # Made-up export for the test: quoted separator, doubled quote, quoted line break,
    # CRLF ends, a byte-order mark, a short line and a long line.
    text = ('﻿Data;Valor;Histórico\r\n'
            '01/02/2025;"1.234,56";"a;b ""c""\r\nd"\r\n'
            '02/02/2025;10,00\r\n'
            '03/02/2025;1;2;3\r\n'
            '04/02/2025;001547;NA\r\n')
    df = spark.createDataFrame([(1, text.encode("utf-8"))], "object_id bigint, content binary")
    rows = {r.linha: r for r in read_ledger_csv(df).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].valor_texto == "1.234,56"
    assert rows[1].historico == 'a;b "c"\r\nd'
    assert rows[2].historico is None
    assert rows[4].valor_texto == "001547" and rows[4].historico == "NA"
    assert rows[1].tipo is None


def test_latin1_file_reads_like_utf8(spark):
    text = "Data;Tipo;Histórico\n05/01/2025;Saída;Conta de água\n"
    df = spark.createDataFrame([(1, text.encode("utf-8")), (2, text.encode("latin-1"))],
                               "object_id bigint, content binary")
    rows = read_ledger_csv(df).orderBy("object_id").collect()
    assert [(r.tipo, r.historico) for r in rows] == [("Saída", "Conta de água")] * 2


def test_empty_and_header_only_files_give_no_rows(spark):
    df = spark.createDataFrame([(1, b""), (2, b"Data;Valor\r\n")], "object_id bigint, content binary")
    assert read_ledger_csv(df).count() == 0


def test_encoding_edge_cases(spark):
    # Made-up file contents for the test: a mark followed by Latin-1 bytes, an empty file,
    # and a file whose invalid byte comes after valid UTF-8.
    rows = [(1, b"\xef\xbb\xbfSa\xedda\n"), (2, b""), (3, "Saída".encode() + b"\xff\n"),
            (4, b"\xef\xbb\xbf" + "Saída\r\n".encode())]
    df = spark.createDataFrame(rows, "object_id bigint, content binary")
    got = {r.object_id: (r.encoding, r.bom, r.texto) for r in decode_exports(df).collect()}
    assert got[1] == ("latin-1", True, "Saída\n")
    assert got[2] == ("utf-8", False, "")
    assert got[3] == ("latin-1", False, "SaÃ\xadda\xff\n")
    assert got[4] == ("utf-8", True, "Saída\r\n")
