"""Object-store path parsing: bronze exports and versioned layer file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A raw export sits directly in its source folder: bronze/<folder>/<name>.
BRONZE_FILE_PATTERN = r"^bronze/([^/]+)/([^/]+)$"

# Leading timestamp written at the start of a versioned file name: 8 digits, then up to 7
# digits or underscores, then an optional underscore.
LEADING_STAMP_PATTERN = r"^\d{8}[\d_]{0,7}_?"


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Last path segment without its final '.extension' (unchanged when it has no dot)."""
    name = last_segment(path)
    return F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def table_name_from_stem(stem: Column) -> Column:
    """Logical table name of a versioned file: drop a leading timestamp, every '_rpa',
    and outer underscores; fall back to the stem when nothing is left."""
    cleaned = F.regexp_replace(
        F.replace(F.regexp_replace(stem, LEADING_STAMP_PATTERN, ""), F.lit("_rpa"), F.lit("")),
        r"^_+|_+$", "")
    return F.when(cleaned == "", stem).otherwise(cleaned)


def _stamp(stem: Column, pattern: str, with_time: bool) -> Column:
    found = F.regexp_extract(stem, pattern, 0)

    def digits(start: int, length: int) -> Column:
        return F.substring(found, start, length).cast("int")

    if with_time:
        time_at = 10 if "_" in pattern else 9
        built = F.call_function(
            "try_make_timestamp_ntz", digits(1, 4), digits(5, 2), digits(7, 2),
            digits(time_at, 2), digits(time_at + 2, 2), digits(time_at + 4, 2))
    else:
        built = F.call_function(
            "try_make_timestamp_ntz", digits(1, 4), digits(5, 2), digits(7, 2),
            F.lit(0), F.lit(0), F.lit(0))
    return F.when(found != "", built)


def timestamp_from_stem(stem: Column) -> Column:
    """Time written in a file name: the leftmost ``yyyyMMdd_HHmmss``, else the leftmost 14
    digits, else the leftmost 8 digits (midnight). Only each pattern's first match is
    tried; an invalid date or time falls through to the next pattern; else null."""
    return F.coalesce(
        _stamp(stem, r"\d{8}_\d{6}", True),
        _stamp(stem, r"\d{14}", True),
        _stamp(stem, r"\d{8}", False),
    )
