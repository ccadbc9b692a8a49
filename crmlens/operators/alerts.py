"""Days on which a channel or store sold unusually little for that weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.operators.base import until, valid_sales

NORMAL_SPREAD = 1.4826  # median distance to standard deviation, for normal values


def _median(values: Column, count: int) -> Column:
    """Median of an array of ``count`` numbers; null for much shorter ones."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) / 2


def revenue_alerts(
    sales: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
    weeks: int = 8,
    threshold: float = 3.0,
) -> DataFrame:
    """One row per wide channel or store and day from cutoff to as_of whose revenue
    lies more than ``threshold`` spreads below what is expected.

    Expected is the median of the same weekday in the ``weeks`` weeks before,
    and the spread is the median distance from that, so single odd weeks don't
    move the baseline. Days without sales count as 0. Lines are reduced to one
    row per day, channel and store first; the windows run over one value's days.
    """
    daily = (
        until(valid_sales(sales), as_of)
        .groupBy("sale_date", channel("sale_type", "wide").alias("channel"), F.col("store_id").cast("string").alias("store"))
        .agg(F.sum("amount").alias("revenue"))
    )
    sides = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in ("channel", "store")])
    totals = (
        daily.withColumn("side", F.explode(sides))
        .groupBy("side.dimension", "side.value", "sale_date")
        .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )
    days = F.sequence(F.lit(cutoff - dt.timedelta(weeks=weeks)), F.lit(as_of))
    every_day = totals.select("dimension", "value").distinct().withColumn("sale_date", F.explode(days))
    weekday = Window.partitionBy("dimension", "value", F.weekday("sale_date")).orderBy("sale_date").rowsBetween(-weeks, -1)
    expected = _median(F.col("before"), weeks)
    spread = NORMAL_SPREAD * _median(F.transform("before", lambda r: F.abs(r - F.col("expected"))), weeks)
    return (
        every_day.join(totals, ["dimension", "value", "sale_date"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(28,2)")))
        .withColumn("before", F.collect_list(F.col("revenue").cast("double")).over(weekday))
        .where(F.col("sale_date") >= F.lit(cutoff))
        .withColumn("expected", expected)
        .withColumn("spread", spread)
        .where(F.col("revenue").cast("double") < F.col("expected") - threshold * F.col("spread"))
        .select("dimension", "value", "sale_date", "revenue", "expected", "spread")
    )
