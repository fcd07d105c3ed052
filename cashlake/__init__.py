"""cashlake: a PySpark engine that turns raw cash-flow ledger exports into a checked,
published star schema and the reports built on it.

Every function takes and returns Spark DataFrames; I/O happens only in ``sources``
and in the whole-layer jobs of ``plans``. Column names, defaults and formats are
parameters; the cash-flow model (eight dimensions and one fact, with Portuguese
table and column names) is the built-in preset.
"""

__version__ = "0.1.0"
