"""Base filters and customer-grain building blocks.

Sale lines are the fact grain. The reporting window ("W") is the valid,
identified sale lines from the cutoff on. First purchases are always taken
over all history: filtering by the cutoff first would turn long-standing
customers into new ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel, is_digital, is_store
from crmlens.functions.dates import month_start


# Columns that identify one sale. Ticket numbers are a per-store counter, so
# the reports' default counts reused numbers once; ("store_id", "sale_id")
# is the true key.
SALE_KEY = ("sale_id",)
TRUE_SALE_KEY = ("store_id", "sale_id")


def valid_sales(sales: DataFrame, identified: bool = True) -> DataFrame:
    """Sale lines (record type 'V'); with identified, only those with a customer id."""
    cond = F.col("record_type") == F.lit(config.SALE)
    if identified:
        cond = cond & F.col("customer_id").isNotNull()
    return sales.filter(cond)


def since(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, column: str = "sale_date") -> DataFrame:
    """Rows on or after the cutoff; a literal bound, so it reaches the scan."""
    return sales.filter(F.col(column) >= F.lit(cutoff))


def until(sales: DataFrame, as_of: dt.date, column: str = "sale_date") -> DataFrame:
    """Rows on or before as_of."""
    return sales.filter(F.col(column) <= F.lit(as_of))


def window_sales(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """W: valid identified sale lines from the cutoff on."""
    return since(valid_sales(sales), cutoff)


def with_channels(sales: DataFrame) -> DataFrame:
    """Adds channel_wide and channel_narrow from sale_type."""
    return sales.withColumn("channel_wide", channel("sale_type", "wide")).withColumn(
        "channel_narrow", channel("sale_type", "narrow")
    )


SALES_EXTRACT_COLUMNS = (
    "sale_id",
    "line_no",
    "store_id",
    "customer_id",
    "sale_date",
    "sale_type",
    "category",
    "amount",
    "discount",
    "cost_amount",
    "channel_wide",
    "channel_narrow",
)


def sales_extract(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """W tagged with both channel taxonomies; repeated rows stay."""
    return with_channels(window_sales(sales, cutoff)).select(*SALES_EXTRACT_COLUMNS)


def sale_totals(sales: DataFrame) -> DataFrame:
    """Identified lines of any record type, reduced to one row per customer,
    day, ticket number and sale type with the summed amount.

    Every count of customers, days or tickets and every sum of amounts over
    these rows equals the one over the lines, so operators that need nothing
    else take them in place of the lines.
    """
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("record_type", "customer_id", "sale_date", "sale_id", "sale_type")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def first_purchase(sales: DataFrame) -> DataFrame:
    """Each identified customer's first sale date and month over all history."""
    return (
        valid_sales(sales)
        .groupBy("customer_id")
        .agg(F.min("sale_date").alias("first_date"))
        .select("customer_id", "first_date", month_start("first_date").alias("first_month"))
    )


def customer_months(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Distinct (customer, active month) pairs of W."""
    return (
        window_sales(sales, cutoff)
        .select("customer_id", month_start("sale_date").alias("activity_month"))
        .distinct()
    )


def customer_month_history(sales: DataFrame) -> DataFrame:
    """Per identified customer: first sale date and the sorted active months.

    One shuffle on customer_id with map-side combining. The month list is
    bounded by the calendar span of the data (twelve a year), never by the
    number of lines, so a placeholder id holding millions of lines still
    yields one short array.
    """
    return (
        valid_sales(sales)
        .groupBy("customer_id")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.array_sort(F.collect_set(month_start("sale_date"))).alias("months"),
        )
        .withColumn("first_month", month_start("first_date"))
    )


def customer_facts(sales: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per-customer base table over all valid lines up to as_of.

    Sales are distinct sale ids; revenue counts repeated rows; channels is
    the number of distinct wide channels used.
    """
    lines = until(valid_sales(sales), as_of).withColumn("channel", channel("sale_type", "wide"))
    return lines.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("sale_id").alias("sales"),
        F.sum("amount").alias("revenue"),
        F.count_distinct("sale_date").alias("purchase_days"),
        F.count_distinct("channel").alias("channels"),
        F.bool_or(is_store("sale_type")).alias("store_buyer"),
        F.bool_or(is_digital("sale_type")).alias("digital_buyer"),
    )


def per_customer(w: DataFrame, sale_key: tuple[str, ...] = SALE_KEY) -> DataFrame:
    """Per customer of a set of lines: distinct sales, revenue and last date.

    Lines are first reduced to one row per (customer, sale); the second
    aggregation then needs no distinct, and the hot placeholder id reaches
    the customer-keyed shuffle as one pre-aggregated row per map task.
    """
    return (
        w.groupBy("customer_id", *sale_key)
        .agg(F.sum("amount").alias("revenue"), F.max("sale_date").alias("last_date"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sales"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.max("last_date").alias("last_purchase"),
        )
    )
