"""Reading the lake's input tables.

Every input table is one Parquet dataset named after the table inside a source
folder.  Readers select only what they use; Spark prunes the Parquet columns
and pushes filters into the scan on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Where table ``name`` lives inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``source_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))
