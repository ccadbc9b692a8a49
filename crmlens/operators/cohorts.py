"""Cohorts, retention and customer lifecycle.

All of these start from one row per customer holding their sorted active
months or purchase days. Those arrays are bounded by the calendar span of
the data, not by the number of lines, so the heaviest customer id costs no
more than any other, and each job needs a single shuffle on customer_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.dates import month_start, months_between_starts
from crmlens.operators.base import customer_month_history, until, valid_sales


def cohort_activity(
    sales: DataFrame | None, cutoff: dt.date = config.DEFAULT_CUTOFF, history: DataFrame | None = None
) -> DataFrame:
    """Customers of each first-purchase month active in each later month.

    The cohort is the first purchase month over all history; only cohorts
    from the cutoff on are kept, so every active month of their members is
    inside the reporting window. history may pass a stored
    customer_month_history instead of the lines.
    """
    history = customer_month_history(sales) if history is None else history
    history = history.filter(F.col("first_month") >= F.lit(cutoff))
    return (
        history.select(F.col("first_month").alias("cohort_month"), F.explode("months").alias("activity_month"))
        .filter(F.col("activity_month") >= F.lit(cutoff))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("customers"))
        .select(
            "cohort_month",
            "activity_month",
            months_between_starts("activity_month", "cohort_month").alias("months_since"),
            "customers",
        )
    )


def new_vs_returning(cohorts: DataFrame) -> DataFrame:
    """Active cohort customers per month: new at offset 0, returning after."""
    kind = F.when(F.col("months_since") == 0, F.lit(config.NEW_CUSTOMER)).otherwise(F.lit(config.RETURNING_CUSTOMER))
    return cohorts.groupBy("activity_month", kind.alias("customer_type")).agg(F.sum("customers").alias("customers"))


def latest_cohort_cac(cohorts: DataFrame, budget: float = config.DEFAULT_COHORT_BUDGET) -> DataFrame:
    """A single budget figure over the size of the latest cohort, even a partial one."""
    base = cohorts.filter(F.col("months_since") == 0).agg(
        F.max("cohort_month").alias("cohort_month"),
        F.max_by("customers", "cohort_month").alias("new_customers"),
    )
    new = F.coalesce(F.col("new_customers"), F.lit(0)).cast("long")
    return base.select(
        "cohort_month",
        new.alias("new_customers"),
        F.when(new > 0, F.lit(float(budget)) / new).otherwise(F.lit(0.0)).alias("cac"),
    )


def retention_matrix(cohorts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Retention percent per cohort starting in [start, end] and months since.

    The window runs over the mart (cohort x offset), partitioned by cohort.
    """
    kept = cohorts.filter(F.col("cohort_month").between(F.lit(start), F.lit(end)))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    pct = F.col("customers").cast("double") / F.col("cohort_size").cast("double") * 100.0
    return (
        kept.withColumn("cohort_size", size)
        .withColumn("retention_pct", pct)
        .select(
            "cohort_month",
            F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
            "months_since",
            "customers",
            "cohort_size",
            "retention_pct",
            F.format_string("%.1f%%", F.round("retention_pct", 1)).alias("label"),
        )
    )


def customer_days(sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per identified customer, the sorted distinct days with a valid sale."""
    lines = valid_sales(sales)
    if as_of is not None:
        lines = until(lines, as_of)
    return lines.groupBy("customer_id").agg(F.array_sort(F.collect_set("sale_date")).alias("days"))


def purchase_intervals(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Per acquisition cohort: repeat buyers, days to second purchase, mean gap.

    The sum of gaps between consecutive purchase days of a customer is
    last minus first day, and there are (days - 1) gaps, so no per-customer
    window is needed.
    """
    days = customer_days(sales)
    first = F.try_element_at("days", F.lit(1))
    per_customer = days.select(
        month_start(first).alias("cohort_month"),
        F.size("days").alias("n_days"),
        F.datediff(F.try_element_at("days", F.lit(2)), first).alias("to_second"),
        F.datediff(F.try_element_at("days", F.lit(-1)), first).alias("span"),
    ).filter(F.col("cohort_month") >= F.lit(cutoff))
    gaps = F.sum(F.col("n_days") - 1)
    return per_customer.groupBy("cohort_month").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("n_days") >= 2).alias("repeat_customers"),
        F.avg(F.when(F.col("n_days") >= 2, F.col("to_second"))).alias("avg_days_to_second"),
        F.when(gaps > 0, F.sum("span").cast("double") / gaps.cast("double")).alias("avg_interval_days"),
    )


def lifecycle_flows(
    sales: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
    churn_days: int = config.DEFAULT_CHURN_DAYS,
) -> DataFrame:
    """Per month: new, returning, reactivated and newly churned customers.

    A purchase day is the first of its month for the customer when the
    previous purchase day falls in an earlier month. Its gap to that
    previous day decides new (no previous day), reactivated (gap above
    churn_days) or returning. A customer churns churn_days after a purchase
    day not followed by another within that many days.
    """
    first_month, last_month = month_start(F.lit(cutoff)), month_start(F.lit(as_of))
    # Each purchase day with its neighbours, built inside the array so an
    # exploded row does not carry the customer's whole list of days.
    steps = F.transform(
        "days",
        lambda d, i: F.struct(
            d.alias("day"),
            F.when(i > 0, F.try_element_at("days", i)).alias("prev_day"),
            F.try_element_at("days", i + 2).alias("next_day"),
        ),
    )
    days = customer_days(sales, as_of).select("customer_id", F.explode(steps).alias("s")).select("customer_id", "s.*")
    month = month_start("day")
    opens_month = F.col("prev_day").isNull() | (month_start("prev_day") < month)
    kind = (
        F.when(F.col("prev_day").isNull(), F.lit("new"))
        .when(F.datediff("day", "prev_day") > churn_days, F.lit("reactivated"))
        .otherwise(F.lit("returning"))
    )
    buyers = (
        days.filter(opens_month)
        .select(month.alias("month"), kind.alias("kind"))
        .filter(F.col("month").between(first_month, last_month))
        .groupBy("month")
        .agg(
            F.count_if(F.col("kind") == "new").alias("new_customers"),
            F.count_if(F.col("kind") == "returning").alias("returning_customers"),
            F.count_if(F.col("kind") == "reactivated").alias("reactivated_customers"),
        )
    )
    churn_day = F.date_add("day", churn_days)
    lapses = days.filter(
        (F.col("next_day").isNull() | (F.datediff("next_day", "day") > churn_days)) & (churn_day <= F.lit(as_of))
    )
    churned = (
        lapses.select("customer_id", month_start(churn_day).alias("month"))
        .filter(F.col("month").between(first_month, last_month))
        .groupBy("month")
        .agg(F.count_distinct("customer_id").alias("churned_customers"))
    )
    calendar = F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    months = buyers.sparkSession.range(1).select(calendar.alias("month"))
    out = months.join(buyers, "month", "left").join(churned, "month", "left")
    return out.select(
        "month",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("new_customers", "returning_customers", "reactivated_customers", "churned_customers")
        ],
    )


def next_purchase_curve(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Per acquisition month and number of days: the chance that a customer has not
    bought again that many days after a purchase (``still_waiting``).

    Every purchase day begins a wait for the next one. Waits that are still open
    on as_of count among those ``at_risk`` up to their length and not beyond, so
    recent customers don't make the chain look slow (the Kaplan-Meier estimate).
    The windows run over one row per cohort and number of days.
    """
    first, last = F.element_at("days", 1), F.element_at("days", -1)
    gaps = F.transform(
        F.sequence(F.lit(1), F.size("days") - 1), lambda i: F.datediff(F.col("days")[i], F.col("days")[i - 1])
    )
    waits = customer_days(sales, as_of).select(
        month_start(first).alias("cohort_month"),
        F.when(F.size("days") > 1, gaps).otherwise(F.array().cast("array<int>")).alias("gaps"),
        F.datediff(F.lit(as_of), last).alias("open"),
    )
    ended = waits.select("cohort_month", F.explode("gaps").alias("days"), F.lit(1).alias("purchases"))
    waiting = waits.select("cohort_month", F.col("open").alias("days"), F.lit(0).alias("purchases"))
    lengths = (
        ended.unionByName(waiting)
        .where(F.col("cohort_month") >= F.lit(cutoff))
        .groupBy("cohort_month", "days")
        .agg(F.sum("purchases").alias("purchases"), F.count("*").alias("waits"))
    )
    longer = Window.partitionBy("cohort_month").orderBy(F.desc("days"))
    shorter = Window.partitionBy("cohort_month").orderBy("days")
    return (
        lengths.withColumn("at_risk", F.sum("waits").over(longer))
        .where(F.col("purchases") > 0)
        .select(
            "cohort_month",
            "days",
            "at_risk",
            "purchases",
            F.product(1 - F.col("purchases") / F.col("at_risk")).over(shorter).alias("still_waiting"),
        )
    )
