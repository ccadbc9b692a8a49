"""Exact customer counts for any span of months and set of channels.

Customers are numbered without gaps, and each month and channel keeps its
customers as bitmaps over those numbers. Bitmaps of months and channels are
merged to count their customers once; the sale lines aren't read again.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.functions.dates import month_start
from crmlens.operators.base import until, window_sales
from crmlens.session import materialize


def reach_bitmaps(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """The customers of each month and wide channel: one row for every 32,768
    customer numbers (``bucket``) with a ``bitmap`` of those that bought.

    Lines are reduced to one row per customer first, which is numbered by its
    partition and its place there, so numbering takes no global sort.
    """
    cell = F.struct(month_start("sale_date").alias("month"), channel("sale_type", "wide").alias("channel"))
    per_customer = until(window_sales(sales, cutoff), as_of).groupBy("customer_id").agg(F.collect_set(cell).alias("cells"))
    placed = materialize(
        per_customer.select(
            "cells", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")
        )
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    numbered = placed.join(offsets, "part").select(F.explode("cells").alias("cell"), (F.col("place") + F.col("offset")).alias("number"))
    return numbered.groupBy("cell.month", "cell.channel", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
    )


def customers_reached(bitmaps: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Customers of every span of months between the two dates' months and of
    every set of channels; spans without customers have 0.

    Within a bucket the months of a set are merged one after the other from each
    first month on, so a span costs one merge whatever its length.
    """
    spark = bitmaps.sparkSession
    names = sorted(config.CHANNELS)
    sets = [chosen for size in range(1, len(names) + 1) for chosen in combinations(names, size)]
    members = spark.createDataFrame([("+".join(s), c) for s in sets for c in s], "channels string, channel string")
    first, last = F.lit(cutoff.replace(day=1)), F.lit(as_of.replace(day=1))
    step = F.expr("interval 1 month")
    per_set = bitmaps.join(F.broadcast(members), "channel").groupBy("bucket", "channels", "month").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    every_set = members.select("channels").distinct()
    months = F.explode(F.sequence(first, last, step))
    # a month without customers still ends a span
    filled = (
        bitmaps.select("bucket").distinct()
        .withColumn("channels", F.explode(F.array(*[F.lit("+".join(s)) for s in sets])))
        .withColumn("month", months)
        .join(per_set, ["bucket", "channels", "month"], "left")
    )
    spans = filled.withColumn("from_month", F.explode(F.sequence(first, F.col("month"), step)))
    so_far = Window.partitionBy("bucket", "channels", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        spans.withColumn("customers", F.bitmap_count(F.bitmap_or_agg("bitmap").over(so_far)))
        .groupBy("from_month", F.col("month").alias("to_month"), "channels")
        .agg(F.sum("customers").alias("customers"))
    )
    asked = every_set.withColumn("to_month", months).withColumn("from_month", F.explode(F.sequence(first, F.col("to_month"), step)))
    return asked.join(counted, ["from_month", "to_month", "channels"], "left").select(
        "from_month", "to_month", "channels", F.coalesce("customers", F.lit(0)).alias("customers")
    )
