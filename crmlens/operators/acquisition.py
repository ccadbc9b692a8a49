"""Customer acquisition: new customers per month, their channels and first
month value, the media budget calendar and acquisition cost (CAC).

New customers are always found over all history (first valid sale ever);
the cutoff only limits which acquisition months are reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.functions.dates import en_month_label, en_short_month_label, month_start, pt_month_label
from crmlens.functions.numeric import pct_change, r2
from crmlens.operators.base import first_purchase, per_customer, since, valid_sales, window_sales
from crmlens.operators.filters import closed_months, filter_channels
from crmlens.sources.budget import read_budget, read_channel_spend


def new_customers(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, firsts: DataFrame | None = None) -> DataFrame:
    """first_purchase restricted to acquisition months from the cutoff on.

    firsts may pass a first_purchase table already computed (and stored) for
    the same lines, so several marts of one refresh scan history once.
    """
    base = firsts if firsts is not None else first_purchase(sales)
    return base.filter(F.col("first_month") >= F.lit(cutoff))


def new_customers_ytd(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, firsts: DataFrame | None = None
) -> DataFrame:
    """New customers per acquisition month with a running total per calendar year."""
    monthly = new_customers(sales, cutoff, firsts).groupBy(F.col("first_month").alias("month")).agg(
        F.count("*").alias("new_customers")
    )
    running = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        en_month_label("month").alias("period"),
        "new_customers",
        F.sum("new_customers").over(running).alias("new_customers_ytd"),
    ).orderBy("month")


def new_customers_by_channel(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "narrow", firsts: DataFrame | None = None
) -> DataFrame:
    """New customers per month and channel of any line on their first day."""
    return count_entries(entry_channels(sales, cutoff, taxonomy, firsts))


def entry_channels(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "narrow", firsts: DataFrame | None = None
) -> DataFrame:
    """Per new customer the month and each channel of any line on the first day.

    Any record type counts on that day, so a same-day return adds its
    channel. Lines are reduced to distinct (customer, day, channel) before
    the join.
    """
    firsts = new_customers(sales, cutoff, firsts)
    day_channels = (
        since(sales.filter(F.col("customer_id").isNotNull()), cutoff)
        .select("customer_id", "sale_date", channel("sale_type", taxonomy).alias("channel"))
        .distinct()
    )
    joined = firsts.withColumnRenamed("first_date", "sale_date").join(day_channels, ["customer_id", "sale_date"])
    return joined.select("customer_id", F.col("first_month").alias("month"), "channel")


def count_entries(entries: DataFrame) -> DataFrame:
    """new_customers_by_channel from the rows of entry_channels."""
    return entries.groupBy("month", "channel").agg(F.count("*").alias("new_customers")).orderBy("month", "channel")


def acquisition_month_value(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "wide", firsts: DataFrame | None = None
) -> DataFrame:
    """New customers' first-month value per channel they used that month."""
    firsts = new_customers(sales, cutoff, firsts).select("customer_id", F.col("first_month").alias("month"))
    sales_in_month = (
        window_sales(sales, cutoff)
        .groupBy("customer_id", month_start("sale_date").alias("month"), channel("sale_type", taxonomy).alias("channel"), "sale_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    return (
        sales_in_month.join(firsts, ["customer_id", "month"])
        .groupBy("month", "channel")
        .agg(
            F.count_distinct("customer_id").alias("new_customers"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.count_distinct("sale_id").alias("sales"),
        )
        .select(
            "month",
            en_month_label("month").alias("period"),
            "channel",
            "new_customers",
            "revenue",
            r2("revenue", "new_customers").alias("revenue_per_customer"),
            r2("sales", "new_customers", integral_numerator=True).alias("frequency"),
        )
    )


def acquisition_mix(new_by_channel: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """new_customers_by_channel for closed months, without OUTROS, labelled 'Jan/25'."""
    return (
        filter_channels(closed_months(new_by_channel, as_of), exclude=[config.OTHER])
        .select("month", en_short_month_label("month").alias("period"), "channel", "new_customers")
        .orderBy("month", "channel")
    )


def ltv_by_entry_channel(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Value of new customers grouped by the single channel of their first purchase.

    The entry channel is the wide channel with the most revenue among the
    customer's valid lines on the first day, ties to the smaller name.
    """
    firsts = new_customers(sales, cutoff)
    first_day = (
        since(valid_sales(sales), cutoff)
        .groupBy("customer_id", "sale_date", channel("sale_type", "wide").alias("channel"))
        .agg(F.sum("amount").alias("revenue"))
    )
    entry = (
        first_day.join(firsts.withColumnRenamed("first_date", "sale_date"), ["customer_id", "sale_date"])
        .groupBy("customer_id")
        .agg(F.min(F.struct((-F.col("revenue")).alias("neg_revenue"), F.col("channel"))).alias("best"))
        .select("customer_id", F.col("best.channel").alias("entry_channel"))
    )
    value = per_customer(window_sales(sales, cutoff))
    return (
        value.join(entry, "customer_id")
        .groupBy("entry_channel")
        .agg(
            F.count("*").alias("customers"),
            F.sum("sales").alias("sales"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
        .select(
            "entry_channel",
            "customers",
            "sales",
            "revenue",
            r2("revenue", "customers").alias("ltv"),
            r2("sales", "customers", integral_numerator=True).alias("frequency"),
        )
    )


def budget_calendar(
    new_ytd: DataFrame, budget_sheet: DataFrame, start: dt.date = config.DEFAULT_CALENDAR_START
) -> DataFrame:
    """Acquisition months from start with the first stored spend of each month."""
    first_row = Window.partitionBy("month").orderBy("entry_no")
    stored = (
        read_budget(budget_sheet)
        .filter(F.col("month").isNotNull())
        .withColumn("rn", F.row_number().over(first_row))
        .filter(F.col("rn") == 1)
        .select("month", "media_cost")
    )
    return (
        new_ytd.filter(F.col("month") >= F.lit(start))
        .select("month")
        .join(stored, "month", "left")
        .select("month", pt_month_label("month").alias("label"), "media_cost")
        .orderBy("month")
    )


def apply_budget_overrides(calendar: DataFrame, edits: DataFrame) -> DataFrame:
    """Latest manual edit per month replaces the stored spend, a cleared cell
    included; negative edits become 0; months outside the calendar are ignored."""
    latest = Window.partitionBy("month_ref").orderBy(F.col("edited_at").desc(), F.col("edit_id").desc())
    last_edit = (
        edits.withColumn("rn", F.row_number().over(latest))
        .filter(F.col("rn") == 1)
        .select(F.col("month_ref").alias("month"), F.col("media_cost").alias("edit_cost"), F.lit(True).alias("edited"))
    )
    edited = F.coalesce(F.col("edited"), F.lit(False))
    corrected = F.when(F.col("edit_cost") < 0, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("edit_cost"))
    return (
        calendar.join(last_edit, "month", "left")
        .select(
            "month",
            "label",
            F.when(edited, corrected).otherwise(F.col("media_cost")).cast("decimal(18,2)").alias("media_cost"),
            edited.alias("edited"),
        )
        .orderBy("month")
    )


def monthly_cac(
    new_ytd: DataFrame,
    corrected_calendar: DataFrame,
    start: dt.date = config.DEFAULT_CAC_START,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Closed months from start: corrected spend over new customers."""
    months = closed_months(new_ytd, as_of, start=start)
    spend = corrected_calendar.select("month", "media_cost")
    cac = F.when(F.col("new_customers") > 0, F.col("media_cost").cast("double") / F.col("new_customers").cast("double"))
    return (
        months.join(spend, "month", "left")
        .select(
            "month",
            pt_month_label("month").alias("period"),
            "new_customers",
            "new_customers_ytd",
            "media_cost",
            cac.alias("cac"),
        )
        .orderBy("month")
    )


def acquisition_kpis(cac: DataFrame) -> DataFrame:
    """Latest budgeted month against the one before it, plus year-to-date.

    monthly_cac has one row per month, so the whole computation is one
    aggregate over a month-sized list.
    """
    row = F.struct("month", "new_customers", "media_cost", "cac")
    agg = cac.agg(
        F.sort_array(F.collect_list(row), asc=False).alias("rows"),
        F.max_by("new_customers_ytd", "month").alias("new_customers_ytd"),
    )
    budgeted = F.filter("rows", lambda r: r["media_cost"].isNotNull())
    candidates = F.when(F.size(budgeted) > 0, budgeted).otherwise(F.col("rows"))
    picked = agg.filter(F.size("rows") > 0).select(
        F.try_element_at(candidates, F.lit(1)).alias("latest"),
        F.try_element_at(candidates, F.lit(2)).alias("previous"),
        "new_customers_ytd",
    )
    prior = F.coalesce(F.col("previous.new_customers"), F.lit(0)).cast("long")
    return picked.select(
        F.col("latest.month").alias("month"),
        F.col("latest.new_customers").alias("new_customers"),
        prior.alias("new_customers_prior"),
        pct_change(F.col("latest.new_customers"), prior).alias("change_pct"),
        F.col("latest.media_cost").alias("media_cost"),
        F.col("latest.cac").alias("cac"),
        "new_customers_ytd",
    )


def months_missing_budget(cac: DataFrame, from_month: dt.date = config.DEFAULT_MISSING_BUDGET_FROM) -> DataFrame:
    """Closed months from from_month with no spend yet."""
    return (
        cac.filter((F.col("month") >= F.lit(from_month)) & F.col("media_cost").isNull())
        .select("month", "period")
        .orderBy("month")
    )


def cac_table(cac: DataFrame) -> DataFrame:
    """monthly_cac as report text: thousands separators, 'R$ ' money, '-' for null."""
    return cac.select(
        "month",
        "period",
        F.format_number("new_customers", 0).alias("new_customers"),
        F.format_number("new_customers_ytd", 0).alias("new_customers_ytd"),
        F.when(F.col("cac").isNull(), F.lit("-"))
        .otherwise(F.concat(F.lit("R$ "), F.format_number("cac", 2)))
        .alias("cac"),
    ).orderBy("month")


def cac_by_channel(cac: DataFrame, new_by_channel: DataFrame, budget_sheet: DataFrame) -> DataFrame:
    """CAC per closed month and channel.

    Where the sheet splits a month's spend by channel, that split is used;
    otherwise the month's total is shared out by each channel's share of
    the month's new customers.
    """
    supplied = (
        read_channel_spend(budget_sheet)
        .filter(F.col("month").isNotNull())
        .groupBy("month", "channel")
        .agg(F.sum("media_cost").alias("supplied_cost"))
    )
    supplied_months = supplied.select("month").distinct().withColumn("has_split", F.lit(True))
    rows = new_by_channel.join(cac.select("month", F.col("media_cost").alias("month_cost")), "month")
    month_total = F.sum("new_customers").over(Window.partitionBy("month"))
    split_cost = (
        F.col("month_cost") * F.col("new_customers").cast("decimal(20,0)") / F.col("month_new").cast("decimal(20,0)")
    )
    has_split = F.coalesce(F.col("has_split"), F.lit(False))
    media_cost = F.when(has_split, F.col("supplied_cost")).otherwise(split_cost).cast("decimal(28,2)")
    return (
        rows.withColumn("month_new", month_total)
        .join(supplied_months, "month", "left")
        .join(supplied, ["month", "channel"], "left")
        .select(
            "month",
            "channel",
            "new_customers",
            media_cost.alias("media_cost"),
            F.when(has_split, F.lit("supplied")).otherwise(F.lit("split")).alias("basis"),
        )
        .withColumn(
            "cac",
            F.when(F.col("new_customers") > 0, F.col("media_cost").cast("double") / F.col("new_customers").cast("double")),
        )
    )


def cohort_payback(
    sales: DataFrame,
    budget: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Cumulative revenue and margin of each acquisition month, month by month,
    against the month's corrected media spend (budget: month, media_cost).

    Lines are reduced to customer and month before the shuffle by customer,
    whose earliest month is the cohort; the rest works on cohort and month.
    """
    end = as_of.replace(day=1)
    in_window = F.col("sale_date") >= F.lit(cutoff)
    by_customer = Window.partitionBy("customer_id")
    active = (
        valid_sales(sales)
        .where(F.col("sale_date") < F.lit(end))
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(
            F.sum(F.when(in_window, F.col("amount"))).alias("revenue"),
            F.sum(F.when(in_window, F.col("amount") - F.col("cost_amount"))).alias("margin"),
        )
        .withColumn("cohort_month", F.min("month").over(by_customer))
        .where(F.col("cohort_month") >= F.lit(cutoff))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"))
    )
    last = F.lit(end) - F.expr("INTERVAL 1 MONTH")
    every_month = F.explode(F.sequence("cohort_month", last.cast("date"), F.expr("INTERVAL 1 MONTH")))
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("buyers").alias("customers"))
    so_far = Window.partitionBy("cohort_month").orderBy("month")

    def total(column: str):
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast("decimal(28,2)").alias(column)

    return (
        sizes.withColumn("month", every_month)
        .join(active.drop("buyers"), ["cohort_month", "month"], "left")
        .select("cohort_month", "month", "customers", total("revenue"), total("margin"))
        .join(budget.select(F.col("month").alias("cohort_month"), "media_cost"), "cohort_month", "left")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "customers",
            "revenue",
            r2("revenue", "customers").alias("revenue_per_customer"),
            "margin",
            "media_cost",
            (F.col("margin") >= F.col("media_cost")).alias("paid_back"),
        )
    )
