"""Named jobs: each reads a folder of record tables and composes the operators.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults,
and returns a DataFrame without collecting it.
"""
