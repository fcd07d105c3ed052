"""Landed CSV exports, parsed inside the JVM.

An export is one row of raw bytes (``object_id``, ``content``). Parsing runs as column
expressions, file by file, so no Python worker touches the data and nothing is shuffled:

1. **Decode.** A leading UTF-8 byte-order mark is noted and removed; if the rest is valid
   UTF-8 it is decoded as such, otherwise the whole file is read as Latin-1 (every byte
   to the code point of the same value).
2. **Records.** A linear regular expression splits the text into records at line ends
   that are not inside a quoted field (a quote only opens a field at its start; doubled
   quotes stay inside). LF and CRLF both end a record; blank lines are skipped.
3. **Fields.** Each record is cut at separators outside quotes; quoted fields lose their
   quotes and doubled quotes become one.
4. **Columns by name.** The header's own names pick each column's position, so files
   with other column orders or extra or missing columns line up by name. Lines with more
   fields than the header are dropped, shorter ones padded with null, and nothing is
   type-inferred: ``001547`` and ``NA`` stay text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Portal header names (as the portal spells them) and the ledger column each feeds.
EXPORT_HEADERS = {
    "Data": "data_texto",
    "Tipo": "tipo",
    "Classficação Categoria": "codigo_categoria",
    "Categoria": "descricao_categoria",
    "Classficação Item": "codigo_item",
    "Item": "descricao_item",
    "Conta": "conta",
    "Centro Custo": "centro_custo",
    "Forma Pagamento": "forma_pagamento",
    "Fornecedor": "fornecedor",
    "Valor": "valor_texto",
    "Histórico": "historico",
    "Número Documento": "numero_documento",
    "Origem": "origem",
    "Pessoa Lançamento": "pessoa_lancamento",
}
LEDGER_COLUMNS = tuple(EXPORT_HEADERS.values())

# The thirteen headers every export must carry; Origem and Pessoa Lançamento are optional.
REQUIRED_HEADERS = tuple(list(EXPORT_HEADERS)[:13])

SEPARATOR = ";"

_QUOTED = r'(?:"(?:[^"]++|"")*+"|")?'
# One record: fields separated by ';', each optionally opening with a quoted part that may
# hold separators and line breaks; ends at a line end outside quotes or at the end of text.
# A carriage return that no line feed follows is text.
PLAIN_PATTERN = r"(?:[^;\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = r"(" + _QUOTED + PLAIN_PATTERN + r"(?:;" + _QUOTED + PLAIN_PATTERN + r")*+)(?:\r?\n|\z)"
# One field, matched after a ';' (a ';' is put in front of the record first, so that every
# match is non-empty and empty fields are never skipped).
FIELD_PATTERN = r";(" + _QUOTED + r"[^;]*+)"

BYTE_ORDER_MARK = bytes.fromhex("EFBBBF")


def spread_files(contents: DataFrame, scan: DataFrame) -> DataFrame:
    """Exports are parsed one file per row, so parallelism is the number of input splits.
    When the rows come in fewer splits than the cluster has task slots (a few large Parquet
    row groups holding many files), hash them by ``object_id`` over the slots; a scan of
    many files already splits per file and is left alone, so raw bytes shuffle only when
    that buys parallelism. ``scan`` is the stored table behind ``contents``: its splits are known
    without running anything."""
    slots = contents.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < slots:
        return contents.repartition(slots, "object_id")
    return contents


def decode_exports(contents: DataFrame, keep: tuple[str, ...] = (), scan: DataFrame | None = None) -> DataFrame:
    """``object_id, encoding, bom, texto`` per export (plus the ``keep`` columns): UTF-8
    when the content after an optional byte-order mark is valid UTF-8, else Latin-1 for
    the whole file. The mark is not part of ``texto``. ``scan`` is the stored table if
    ``contents`` is joined from it."""
    contents = spread_files(contents, contents if scan is None else scan)
    bom = F.substring(F.col("content"), 1, 3) == F.lit(BYTE_ORDER_MARK)
    body = F.when(bom, F.expr("substring(content, 4)")).otherwise(F.col("content"))
    valid = F.call_function("is_valid_utf8", body.cast("string"))
    return contents.select(
        "object_id", *keep,
        F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        bom.alias("bom"),
        decoded_text(body, valid).alias("texto"),
    )


def decoded_text(body: Column, is_utf8: Column) -> Column:
    """The bytes ``body`` as text: UTF-8, else Latin-1."""
    return F.when(is_utf8, body.cast("string")).otherwise(F.decode(body, "ISO-8859-1"))


def split_records(text: Column) -> Column:
    """The records of a text, header included. Blank lines are skipped."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), F.lit(1)), lambda r: r != "")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """A record's fields, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), record), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, _unquote)


def export_records(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per export: its header fields and its data records, in order. Blank lines are skipped,
    before the header too."""
    every = split_records(F.col("texto"))
    count = F.size(every)
    return decoded.select(
        "object_id", *keep, "encoding", "bom",
        F.when(count >= 1, split_fields(F.element_at(every, 1))).alias("header"),
        F.when(count >= 2, F.slice(every, 2, count - 1))
         .otherwise(F.array().cast("array<string>")).alias("records"),
    )


def header_columns(header: Column) -> list[Column]:
    """The header's fields, how many they are, and each ledger column's position among them (0 when
    the header lacks it)."""
    return [F.coalesce(header, F.array().cast("array<string>")).alias("header"), F.size(header).alias("largura"),
            *[F.coalesce(F.array_position(header, h), F.lit(0)).cast("int").alias(f"_at_{c}") for h, c in EXPORT_HEADERS.items()]]


def export_lines(decoded: DataFrame, keep: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """One row per data record: ``linha`` (1-based among the file's data records), the raw
    record text, its fields, and the header width; plus each ledger column's position in
    the header (0 when the header lacks it). With ``outer`` a file without data records
    keeps one row whose ``linha`` is null."""
    files = export_records(decoded, keep).select(
        "object_id", *keep, "records", "encoding", "bom", *header_columns(F.col("header")))
    positions = [f"_at_{c}" for c in LEDGER_COLUMNS]
    # Always the outer form: an inner explode lets the optimizer infer a non-empty filter
    # on ``records`` and push it below the join, which would split every file a second
    # time (and every file, selected or not). Files without records are dropped after the
    # explode instead, where nothing can move them.
    lines = files.select(
        "object_id", *keep, "encoding", "bom", "header", "largura", *positions,
        F.posexplode_outer("records").alias("_pos", "registro"))
    if not outer:
        lines = lines.where(F.col("_pos").isNotNull())
    return (lines.withColumn("linha", (F.col("_pos") + 1).cast("bigint"))
            .withColumn("campos", split_fields(F.col("registro")))
            .drop("_pos"))


def ledger_cells(lines: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS) -> list[Column]:
    """The ledger ``columns`` of parsed lines, by header name: absent headers and missing
    trailing fields give null, and so do empty fields."""
    cells = []
    for column in columns:
        at = F.col(f"_at_{column}")
        value = F.when(at > 0, F.try_element_at(F.col("campos"), at))
        cells.append(F.nullif(value, F.lit("")).alias(column))
    return cells


def read_ledger_csv(contents: DataFrame, keep: tuple[str, ...] = (), scan: DataFrame | None = None) -> DataFrame:
    """Every kept data line of every export as text columns named by the ledger model.

    Lines with more fields than the header are dropped; ``linha`` still counts them.
    """
    return kept_lines(export_lines(decode_exports(contents, keep, scan), keep), keep)


def kept_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ledger columns of parsed ``lines``, without lines that have more fields than the header."""
    kept = lines.where(F.size("campos") <= F.col("largura"))
    return kept.select("object_id", *keep, "linha", *ledger_cells(kept))
