"""kelpie: load tables and measure their quality with Spark.

The package is a set of plain functions that take and return DataFrames:

- ``kelpie.sources``: delimited text, Parquet, landed CSV lines and catalog-described tables.
- ``kelpie.functions``: column expressions: quality metrics, parsing of string fields, key forms.
- ``kelpie.operators``: table operators: keyed upserts, writers, constraints, profiling.
- ``kelpie.streaming``: the same loads and metrics as restartable Structured Streaming queries.
- ``kelpie.plans``: end-to-end jobs over a folder of tables, each a function of (spark, folder).
"""

__version__ = "0.1.0"
