"""Global ranks and running sums without a single-task window.

A window ordered over all customers with no partition key runs in one task.
Instead, Spark deals the rows out in ranges of their order, each range is
ranked with its own window, and the totals of the ranges before it (one row
per range) complete the result. Results are exact; only where one range ends
and the next begins is up to Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.session import materialize


def _in_ranges(df: DataFrame, *order: Column) -> DataFrame:
    """The rows, stored with ``_part``: the number of their range in order.
    Stored, since a repeated run could draw the ranges differently."""
    return materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))


def share_boundaries(df: DataFrame, shares: dict[str, Sequence[float]]) -> dict[str, list[Decimal | None]]:
    """Per column and share, the smallest value that has at least this share
    of all rows strictly below it, or None when no value has.

    Values are first reduced to their counts, so one held by a third of the
    rows is a single row. Only the boundaries reach the driver.
    """
    values = [F.struct(F.lit(name).alias("name"), F.col(name).cast("decimal(28,2)").alias("value")) for name in shares]
    counts = df.select(F.inline(F.array(*values))).groupBy("name", "value").agg(F.count("*").alias("n"))
    ranged = _in_ranges(counts, F.col("name"), F.col("value"))
    earlier = Window.partitionBy("name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("name", "_part").agg(F.sum("n").alias("part_n"))
    offsets = totals.select(
        "name",
        "_part",
        F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("before"),
        F.sum("part_n").over(Window.partitionBy("name")).alias("total"),
    )
    smaller = Window.partitionBy("name", "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce(F.col("within"), F.lit(0))
    ranked = ranged.withColumn("within", F.sum("n").over(smaller)).join(offsets, ["name", "_part"])
    wanted = sorted({s for of_column in shares.values() for s in of_column})
    found = ranked.groupBy("name").agg(*[F.min(F.when(below / F.col("total") >= s, F.col("value"))) for s in wanted])
    rows = {name: dict(zip(wanted, boundaries)) for name, *boundaries in found.collect()}
    return {name: [rows.get(name, {}).get(s) for s in of_column] for name, of_column in shares.items()}


def boundaries_reached(value: str, boundaries: Sequence[Decimal | None]) -> Column:
    """How many of the boundaries the value is at or above; None is never reached."""
    reached = [F.when(F.col(value) >= F.lit(b), 1).otherwise(0) for b in boundaries if b is not None]
    return sum(reached, F.lit(0))


def with_descending_positions(df: DataFrame, value: str, key: str) -> DataFrame:
    """Adds ``position`` (1-based, by value descending then key ascending),
    ``running`` (sum of value up to and including the row), ``total`` (sum
    of all values) and ``n_total`` (row count).

    Ranges are cut by value and key together, so a value that a third of the
    rows share is still ranked by many tasks, whatever its keys look like.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    ranged = _in_ranges(df, *order)
    totals = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_count_off"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_off"),
        F.sum("_n").over(Window.partitionBy()).alias("n_total"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("_part").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_pos", F.row_number().over(within)).withColumn("_run", F.sum(value).over(running))
    return ranked.join(offsets, "_part").select(
        *df.columns,
        (F.col("_count_off") + F.col("_pos")).cast("long").alias("position"),
        (F.col("_sum_off") + F.col("_run")).alias("running"),
        "total",
        F.col("n_total").cast("long").alias("n_total"),
    )
