"""Inventory analytics on Spark.

Merges monthly warehouse stock files with inconsistent layouts into one table, cleans and
de-duplicates it, measures data quality before and after cleaning, profiles tables into a
data dictionary and computes inventory KPIs (turnover, days inventory outstanding, stock-level
and rotation classes). Every operator is a DataFrame transformation; jobs in ``plans`` and
``streaming`` read the source tables from a folder and write their results as Parquet.
"""

__all__ = ["config", "functions", "sources", "operators", "plans", "streaming"]
