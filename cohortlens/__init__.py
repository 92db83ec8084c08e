"""cohortlens: cohort progress and risk analytics on Spark.

Tracks postgraduate students through their milestones and progress reviews,
reports on cohorts, scores risk of delay or dropout with rules and models,
plans reminder mail, screens text and monitors drift. Every operator takes and
returns Spark DataFrames; the named jobs in :mod:`cohortlens.plans` read a
folder of Parquet tables and compose the operators.
"""

DEFAULT_AS_OF = "2026-04-28"
"""Reference date of the records extract; every job takes ``as_of`` explicitly."""
