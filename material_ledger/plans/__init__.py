"""Reports. Each takes a SparkSession, a source and optional settings, and returns a DataFrame.

The source is a directory of Parquet tables or a :class:`~material_ledger.Tables` instance.
"""
