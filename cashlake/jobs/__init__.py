"""Ready-made jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the service's tables from ``tables_dir``
and returns the result as a DataFrame. Jobs that publish or stream write under the
session's shared checkpoint folder.
"""
