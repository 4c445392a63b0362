"""Spark jobs for an online shop's data: reports, searches, catalog documents,
data quality checks, the migration of an old denormalized export, and the
rules that apply a feed of change requests to orders, lines and stock.

Every operator takes DataFrames and returns DataFrames; ``commerce_spark.plans``
wires the operators to the shop's Parquet extracts, one job per function.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
