"""Small helpers for tables: reading, joining bounded tables and numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens.session import materialize
from crmlens.sources.tables import table_path

BROADCAST_BYTES = 8_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def broadcast_if_small(table: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Marks the table for broadcasting if its rows, measured now, take fewer
    than ``most_bytes``; a larger one is left for Spark to join by a shuffle."""
    width = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in table.columns]
    size = table.agg(F.sum(sum(width, F.lit(16)))).first()[0] or 0
    return F.broadcast(table) if size < most_bytes else table


def numbered(table: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position``, the row's place from 0 in the given total order.

    Sorts by ranges, numbers each partition's rows and adds what the earlier
    partitions hold, so no task sees all rows.
    """
    placed = materialize(
        table.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return placed.join(F.broadcast(offsets), "part").withColumn("position", F.col("place") + F.col("offset")).drop("part", "place", "offset")
