"""Typed views of the ledger's text columns: entry dates and amounts.

The exports carry dates and amounts as free text. Both parsers accept an explicit set of
shapes, check the shape with a regular expression and build the value from its parts, so
an impossible date (31/02/2025) or an ambiguous amount becomes null instead of a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates with 1-2 digit day and month, optionally followed by a time of day.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})( \d{2}:\d{2}:\d{2})?\z"
# ISO dates, optionally followed by a time of day.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# Amounts in Brazilian notation once every '.' (thousands mark) is removed: sign, digits,
# and at most two decimals after a ','.
AMOUNT_PATTERN = r"^-?\d+(,\d{1,2})?\z"

AMOUNT_TYPE = "decimal(18,2)"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_entry_date(text: Column | str) -> Column:
    """Entry-date text to ``timestamp_ntz``: ``d/M/yyyy`` or ``yyyy-MM-dd``, each with an
    optional `` HH:mm:ss``; null unless the whole text has one of these shapes and names a
    real date and time. Time of day is kept.

    The shape is checked first; a day-first date is then rewritten to ISO order and both
    go through Spark's own string-to-timestamp conversion, which rejects impossible dates
    and times (31/02, hour 24) and involves no time zone.
    """
    text = _as_column(text)
    iso = (F.when(text.rlike(DAY_FIRST_PATTERN), F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1$4"))
           .when(text.rlike(ISO_PATTERN), text))
    return iso.try_cast("timestamp_ntz")


def parse_amount(text: Column | str) -> Column:
    """Amount text to ``decimal(18,2)``. Every '.' is a thousands mark and ',' the decimal
    point ('1.234,56' is 1234.56, '12.50' is 1250.00); the sign is kept as written; anything
    else (currency symbols, letters, empty text, overflow) is null."""
    text = _as_column(text)
    digits = F.regexp_replace(text, r"\.", "")
    return F.when(
        digits.rlike(AMOUNT_PATTERN),
        F.regexp_replace(digits, ",", ".").try_cast(AMOUNT_TYPE),
    )


def day_difference_floor(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when ``end`` is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
