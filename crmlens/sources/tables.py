"""Loading the raw tables.

Each table is one Parquet dataset named ``<location>/<name>.parquet`` (a
file or a folder of files, possibly partitioned). Reads are lazy: filters and
column choices of the operators reach the scan as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlens.sources.schemas import TABLES


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(location, name))


def load_tables(spark: SparkSession, location: str, names=None) -> dict[str, DataFrame]:
    """Read several raw tables; all known tables when names is None."""
    return {name: load_table(spark, location, name) for name in (names or TABLES)}
