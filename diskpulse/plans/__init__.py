"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs, applies the operators and returns a
DataFrame; nothing is collected.  Jobs with an exact SQL statement of their
result keep it beside their code as a ``*_SQL`` constant (DuckDB dialect, over
the tables registered as views under their own names); tests compare the two.
"""
