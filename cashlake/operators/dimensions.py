"""Dimension builders of the cash-flow star schema.

Every dimension is the distinct members of one or more refined-ledger columns, each
numbered by first appearance (the smallest ``row_ord`` holding it). Missing values (the
empty string in the refined ledger) become a default member label, identically on the
dimension and fact sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashlake.functions.parsing import parse_entry_date
from cashlake.operators.keys import dense_keys, fetch_by_position, first_appearance

# Default member labels, written with accents as the published tables show them.
NOT_PROVIDED = "Não Informado"
UNALLOCATED = "Não Alocado"
UNALLOCATED_CODE = "NAO_ALOCADO"

ORDER_COL = "row_ord"


def with_default(column: str | Column, label: str | None, blank_as_null: bool = True) -> Column:
    """The column with missing values replaced by ``label``.

    With ``blank_as_null`` the empty string counts as missing (the refined ledger writes
    '' for every missing cell); without it only nulls are replaced.
    """
    value = F.col(column) if isinstance(column, str) else column
    if label is None:
        return value
    if blank_as_null:
        value = F.nullif(value, F.lit(""))
    return F.coalesce(value, F.lit(label))


@dataclass(frozen=True)
class LabelDimension:
    """A single-label dimension: ``key`` numbers the distinct values of ``source``."""

    name: str
    source: str
    key: str
    label: str
    default: str | None

    def member(self, blank_as_null: bool = True) -> Column:
        return with_default(self.source, self.default, blank_as_null)


LABEL_DIMENSIONS = {
    d.name: d
    for d in (
        LabelDimension("dim_instituicao", "instituicao", "sk_instituicao", "instituicao", None),
        LabelDimension("dim_tipo_lancamento", "tipo", "sk_tipo_lancamento", "tipo_lancamento", NOT_PROVIDED),
        LabelDimension("dim_conta", "conta", "sk_conta", "conta", NOT_PROVIDED),
        LabelDimension("dim_centro_custo", "centro_custo", "sk_centro_custo", "centro_custo", UNALLOCATED),
        LabelDimension("dim_forma_pagamento", "forma_pagamento", "sk_forma_pagamento", "forma_pagamento", NOT_PROVIDED),
        LabelDimension("dim_fornecedor", "fornecedor", "sk_fornecedor", "fornecedor", NOT_PROVIDED),
        LabelDimension("dim_origem", "origem", "sk_origem", "origem", NOT_PROVIDED),
        LabelDimension("dim_pessoa_lancamento", "pessoa_lancamento", "sk_pessoa_lancamento", "pessoa_lancamento", NOT_PROVIDED),
    )
}

# The eight tables of the published model, in build order.
STAR_DIMENSIONS = (
    "dim_instituicao", "dim_tipo_lancamento", "dim_categoria", "dim_conta",
    "dim_centro_custo", "dim_forma_pagamento", "dim_fornecedor", "dim_tempo",
)

CATEGORY_COLUMNS = ("codigo_categoria", "descricao_categoria", "descricao_item")


def build_label_dimension(silver: DataFrame, spec: LabelDimension | str,
                          blank_as_null: bool = True) -> DataFrame:
    """Distinct defaulted members of one column, keyed 1..n by first appearance."""
    if isinstance(spec, str):
        spec = LABEL_DIMENSIONS[spec]
    members = first_appearance(silver, spec.member(blank_as_null), spec.label, ORDER_COL)
    return dense_keys(members, ORDER_COL, spec.key).select(spec.key, spec.label)


def category_item_code(blank_as_null: bool = True) -> Column:
    return with_default("codigo_item", UNALLOCATED_CODE, blank_as_null)


def _defaulted_category_rows(silver: DataFrame, blank_as_null: bool) -> DataFrame:
    return silver.select(
        category_item_code(blank_as_null).alias("codigo_item"),
        with_default("codigo_categoria", UNALLOCATED_CODE, blank_as_null).alias("codigo_categoria"),
        with_default("descricao_categoria", UNALLOCATED, blank_as_null).alias("descricao_categoria"),
        with_default("descricao_item", UNALLOCATED, blank_as_null).alias("descricao_item"),
        F.col(ORDER_COL),
    )


def build_category_dimension(silver: DataFrame, labels_from: str = "first",
                             blank_as_null: bool = True) -> DataFrame:
    """One member per item code (its business key); rows without a code share the
    ``NAO_ALOCADO`` member. Labels come from the code's first row (``labels_from='first'``)
    or, for a type 1 dimension that overwrites old labels, its last row (``'last'``).
    Keys always follow the code's first appearance.

    Codes are found by a hash aggregation of positions only; after numbering, the labels
    of the chosen rows are fetched by position."""
    rows = _defaulted_category_rows(silver, blank_as_null)
    members = rows.groupBy("codigo_item").agg(
        F.min(ORDER_COL).alias(ORDER_COL), F.max(ORDER_COL).alias("_last"))
    keyed = dense_keys(members, ORDER_COL, "sk_categoria")
    label_at = ORDER_COL if labels_from == "first" else "_last"
    labelled = fetch_by_position(
        keyed.select("sk_categoria", "codigo_item", F.col(label_at).alias("_at")),
        rows.select(F.col(ORDER_COL).alias("_at"), *CATEGORY_COLUMNS), "_at")
    return labelled.select(
        "sk_categoria", F.col("codigo_item").alias("fk_categoria"), "codigo_categoria",
        "descricao_categoria", "codigo_item", "descricao_item")


def calendar_attributes(ts: Column) -> list[Column]:
    """Year, month, day, quarter, ISO weekday (Monday 1 .. Sunday 7) and English month
    and weekday names of a timestamp."""
    return [
        F.year(ts).cast("bigint").alias("ano"),
        F.month(ts).cast("bigint").alias("mes"),
        F.dayofmonth(ts).cast("bigint").alias("dia"),
        F.quarter(ts).cast("bigint").alias("trimestre"),
        (F.weekday(ts) + 1).cast("bigint").alias("dia_semana"),
        F.date_format(ts, "MMMM").alias("nome_mes"),
        F.date_format(ts, "EEEE").alias("nome_dia_semana"),
    ]


def build_time_dimension(silver: DataFrame, date_col: str = "data_texto") -> DataFrame:
    """Distinct valid entry timestamps (time of day kept), keyed by first appearance,
    with calendar attributes computed after deduplication."""
    dated = silver.select(parse_entry_date(date_col).alias("data"), F.col(ORDER_COL)).where(
        F.col("data").isNotNull())
    members = dated.groupBy("data").agg(F.min(ORDER_COL).alias(ORDER_COL))
    keyed = dense_keys(members, ORDER_COL, "sk_tempo")
    return keyed.select("sk_tempo", "data", *calendar_attributes(F.col("data")))


def build_dimension(silver: DataFrame, name: str, blank_as_null: bool = True) -> DataFrame:
    """Any dimension of the model by table name."""
    if name == "dim_categoria":
        return build_category_dimension(silver, "first", blank_as_null)
    if name == "dim_categoria_type1":
        return build_category_dimension(silver, "last", blank_as_null)
    if name == "dim_tempo":
        return build_time_dimension(silver)
    return build_label_dimension(silver, name, blank_as_null)


_STAR_LABELS = ("dim_instituicao", "dim_tipo_lancamento", "dim_conta", "dim_centro_custo",
                "dim_forma_pagamento", "dim_fornecedor")


def star_members(silver: DataFrame, blank_as_null: bool = True) -> DataFrame:
    """Every member of the eight model dimensions with its first position, from one scan:
    each ledger row yields one (dimension, member) entry per dimension, and one partial
    then final hash aggregation keeps each member's first position. Time members are
    carried as their ISO text."""
    entries = [F.struct(F.lit(name).alias("dim"), LABEL_DIMENSIONS[name].member(blank_as_null).alias("member"))
               for name in _STAR_LABELS]
    entries.append(F.struct(F.lit("dim_categoria").alias("dim"), category_item_code(blank_as_null).alias("member")))
    entries.append(F.struct(F.lit("dim_tempo").alias("dim"),
                            parse_entry_date("data_texto").cast("string").alias("member")))
    exploded = silver.select(F.col(ORDER_COL), F.inline(F.array(*entries)))
    exploded = exploded.where((F.col("dim") != "dim_tempo") | F.col("member").isNotNull())
    return exploded.groupBy("dim", "member").agg(F.min(ORDER_COL).alias(ORDER_COL))


def star_dimensions_from_members(keyed: DataFrame, category_labels: DataFrame) -> dict[str, DataFrame]:
    """Split keyed star members (``dim, member, row_ord, _key``) into the eight tables;
    ``category_labels`` holds the labels of each item code's first row by position."""
    def of(name: str) -> DataFrame:
        return keyed.where(F.col("dim") == name)

    dims = {}
    for name in _STAR_LABELS:
        spec = LABEL_DIMENSIONS[name]
        dims[name] = of(name).select(F.col("_key").alias(spec.key), F.col("member").alias(spec.label))
    codes = of("dim_categoria").select("_key", "member", ORDER_COL)
    dims["dim_categoria"] = fetch_by_position(codes, category_labels, ORDER_COL).select(
        F.col("_key").alias("sk_categoria"), F.col("member").alias("fk_categoria"),
        "codigo_categoria", "descricao_categoria", F.col("member").alias("codigo_item"), "descricao_item")
    data = F.col("member").cast("timestamp_ntz")
    dims["dim_tempo"] = of("dim_tempo").select(
        F.col("_key").alias("sk_tempo"), data.alias("data"), *calendar_attributes(data))
    return {name: dims[name] for name in STAR_DIMENSIONS}


def build_star_dimensions(silver: DataFrame, blank_as_null: bool = True) -> dict[str, DataFrame]:
    """The eight dimensions of the published model, by table name, from one pass over
    the ledger. Numbering writes the keyed members once, so the eight tables read them
    back instead of each recomputing the pass."""
    keyed = dense_keys(star_members(silver, blank_as_null), ORDER_COL, "_key", group_cols=["dim"])
    labels = _defaulted_category_rows(silver, blank_as_null).select(ORDER_COL, *CATEGORY_COLUMNS)
    return star_dimensions_from_members(keyed, labels)


def merge_dimension_members(published: DataFrame, silver: DataFrame, spec: LabelDimension | str,
                            blank_as_null: bool = True) -> DataFrame:
    """Upsert a published dimension with the members of a new load: published members keep
    their keys; new members get the next keys after the published maximum, by first
    appearance in the new load. ``novo`` marks the new members."""
    if isinstance(spec, str):
        spec = LABEL_DIMENSIONS[spec]
    members = first_appearance(silver, spec.member(blank_as_null), spec.label, ORDER_COL)
    new = members.join(published.select(spec.label), spec.label, "left_anti")
    top = published.agg(F.coalesce(F.max(spec.key), F.lit(0))).scalar()
    keyed = dense_keys(new, ORDER_COL, spec.key).withColumn(spec.key, F.col(spec.key) + top)
    return (published.select(spec.key, spec.label, F.lit(False).alias("novo"))
            .unionByName(keyed.select(spec.key, spec.label, F.lit(True).alias("novo"))))
