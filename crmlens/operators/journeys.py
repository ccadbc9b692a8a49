"""How customers move between channels until they are loyal or lost, and how
much each channel contributes to loyalty."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.operators.base import until, valid_sales

START, LOYAL, LOST = "start", "loyal", "lost"
EFFECTS_DDL = "channel string, visits bigint, success double, success_without double, removal_effect double"


def channel_steps(
    sales: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
    churn_days: int = config.DEFAULT_CHURN_DAYS,
    loyal_days: int = 5,
) -> DataFrame:
    """Steps between channels in customers' journeys, with each step's chance.

    A journey leads from 'start' through the channels of successive purchase
    days. It ends as 'loyal' after purchase day number ``loyal_days``, or as
    'lost' when ``churn_days`` days without a purchase follow an earlier one;
    journeys still open at as_of are left out. The channel of a day is the one
    with the greatest revenue, ties going to the first name.

    Lines are summed per customer, day and channel first, so the windows run
    over one customer's purchase days, which the calendar bounds.
    """
    best = F.min_by("channel", F.struct(-F.col("revenue"), "channel"))
    days = (
        until(valid_sales(sales), as_of)
        .groupBy("customer_id", "sale_date", channel("sale_type", "wide").alias("channel"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
        .groupBy("customer_id", "sale_date")
        .agg(best.alias("channel"))
    )
    ordered = Window.partitionBy("customer_id").orderBy("sale_date")
    quiet_until = F.date_add("sale_date", churn_days)
    lost = (quiet_until <= F.lit(as_of)) & (F.col("next_date").isNull() | (F.col("next_date") > quiet_until))
    journeys = (
        days.withColumn("number", F.row_number().over(ordered))
        .withColumn("next_date", F.lead("sale_date").over(ordered))
        .withColumn("came_from", F.lag("channel", 1, START).over(ordered))
        .where(F.col("number") <= loyal_days)
        .withColumn("outcome", F.when(F.col("number") == loyal_days, LOYAL).when(lost, LOST))
        .withColumn("last", F.min(F.when(F.col("outcome").isNotNull(), F.col("number"))).over(Window.partitionBy("customer_id")))
        .where(F.col("number") <= F.col("last"))
    )
    arrival = F.struct(F.col("came_from").alias("from_state"), F.col("channel").alias("to_state"))
    end = F.when(F.col("number") == F.col("last"), F.struct(F.col("channel").alias("from_state"), F.col("outcome").alias("to_state")))
    return (
        journeys.select(F.inline(F.array_compact(F.array(arrival, end))))
        .groupBy("from_state", "to_state")
        .agg(F.count("*").alias("steps"))
        .withColumn("chance", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_state")))
    )


def _success(chances: dict[tuple[str, str], float], channels: list[str], removed: str | None = None) -> float:
    """Chance of reaching 'loyal' from 'start' when every step into the removed channel leads to 'lost'."""
    states = [START, *channels]
    stay = np.array([[0.0 if b == removed else chances.get((a, b), 0.0) for b in states] for a in states])
    won = np.array([chances.get((a, LOYAL), 0.0) for a in states])
    return float(np.linalg.solve(np.eye(len(states)) - stay, won)[0])


def removal_effects(steps: DataFrame) -> DataFrame:
    """One row per channel of a table of steps: its purchase days, the chance of
    loyalty with and without it, and the share of that chance lost without it.

    The driver holds one row per pair of channels, 35 at most."""
    rows = steps.collect()
    chances = {(r.from_state, r.to_state): r.chance for r in rows}
    channels = sorted({r.to_state for r in rows} - {LOYAL, LOST})
    success = _success(chances, channels) if channels else 0.0
    effects = []
    for name in channels:
        without = _success(chances, channels, name)
        visits = sum(r.steps for r in rows if r.to_state == name)
        effects.append((name, visits, success, without, 1 - without / success if success else None))
    return steps.sparkSession.createDataFrame(effects, EFFECTS_DDL)
