"""The cash-flow fact: one row per refined-ledger row with every surrogate key resolved.

The fact is never deduplicated or aggregated, so it has exactly as many rows as the
refined ledger. Each key comes from a left join of the row's defaulted label to its
dimension. The joins are plain equi-joins: adaptive execution turns the ones against
small dimensions into broadcast hash joins once their real size is known. Of a supplier dimension
too large to ship, only the heavy suppliers are shipped, and only the other rows are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.functions.parsing import parse_amount, parse_entry_date
from cashlake.operators.dimensions import (
    LABEL_DIMENSIONS,
    ORDER_COL,
    build_star_dimensions,
    category_item_code,
)
from cashlake.operators.joins import lookup_left_join

FACT_TABLE = "fato_fluxo_caixa"

FACT_COLUMNS = (
    "data", "sk_instituicao", "sk_tipo_lancamento", "sk_categoria", "fk_categoria",
    "sk_conta", "sk_centro_custo", "sk_forma_pagamento", "sk_fornecedor", "sk_tempo",
    "valor", "historico", "numero_documento", "data_hora_coleta", ORDER_COL,
)

_FACT_LABEL_DIMENSIONS = (
    "dim_instituicao", "dim_tipo_lancamento", "dim_conta", "dim_centro_custo",
    "dim_forma_pagamento", "dim_fornecedor",
)


def as_of_literal(as_of: dt.datetime | str):
    """A ``timestamp_ntz`` literal for the run time that stamps every loaded row."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def fact_base(silver: DataFrame, blank_as_null: bool = True) -> DataFrame:
    """Refined-ledger rows with defaulted labels, business keys and parsed values, before
    the key lookups."""
    labels = [LABEL_DIMENSIONS[n].member(blank_as_null).alias(LABEL_DIMENSIONS[n].label)
              for n in _FACT_LABEL_DIMENSIONS]
    return silver.select(
        F.col(ORDER_COL),
        parse_entry_date("data_texto").alias("data"),
        parse_amount("valor_texto").alias("valor"),
        category_item_code(blank_as_null).alias("fk_categoria"),
        *labels,
        "historico",
        "numero_documento",
    )


def build_fact(silver: DataFrame, as_of: dt.datetime | str,
               dimensions: dict[str, DataFrame] | None = None,
               blank_as_null: bool = True) -> DataFrame:
    """Fact rows for ``silver`` with keys from ``dimensions`` (built from ``silver`` when
    not given, e.g. when they were written and read back)."""
    if dimensions is None:
        dimensions = build_star_dimensions(silver, blank_as_null)
    fact = fact_base(silver, blank_as_null)
    for name in _FACT_LABEL_DIMENSIONS:
        spec = LABEL_DIMENSIONS[name]
        members = dimensions[name].select(spec.key, spec.label)
        # Suppliers alone can outgrow a broadcast, and a few of them hold much of the ledger.
        fact = (lookup_left_join(fact, members, spec.label) if name == "dim_fornecedor"
                else fact.join(members, spec.label, "left"))
    fact = fact.join(dimensions["dim_categoria"].select("fk_categoria", "sk_categoria"),
                     "fk_categoria", "left")
    fact = fact.join(dimensions["dim_tempo"].select("data", "sk_tempo"), "data", "left")
    return fact.select(
        *FACT_COLUMNS[:13],
        as_of_literal(as_of).alias("data_hora_coleta"),
        ORDER_COL,
    )
