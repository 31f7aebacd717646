"""Runnable jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write also
take `warehouse_dir`, which defaults to a new shared scratch directory. Each `<area>_sql` module
holds the DuckDB reference queries that tests use to verify the exact results of `<area>`.
"""
