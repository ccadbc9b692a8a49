"""Channel marts: daily sales, omnichannel profiles, channel totals and
lifetime value per channel, overall and per month.

Two ways of counting sales coexist on purpose. The "per customer first"
marts count distinct sale ids per customer and then add them up, so a
ticket number reused by another customer or store counts again. The
"global" marts count distinct sale ids within the channel or month. Both
are kept, under separate names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel, is_digital, is_store
from crmlens.functions.dates import en_month_label, month_start
from crmlens.functions.numeric import r2
from crmlens.operators.base import SALE_KEY, since, valid_sales, window_sales


def daily_channel_sales(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, sale_key: tuple[str, ...] = SALE_KEY
) -> DataFrame:
    """Per sale date and wide channel: distinct sales, distinct customers, revenue.

    sale_key names the columns that identify a sale; the default counts
    ticket numbers, which repeat across stores.
    """
    w = window_sales(sales, cutoff).withColumn("channel", channel("sale_type", "wide"))
    return (
        w.groupBy("sale_date", "channel")
        .agg(
            F.count_distinct(*sale_key).alias("sales"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("revenue"),
        )
        .select(
            "sale_date",
            F.year("sale_date").cast("int").alias("year"),
            F.month("sale_date").cast("int").alias("month"),
            F.dayofmonth("sale_date").cast("int").alias("day"),
            "channel",
            "sales",
            "customers",
            "revenue",
        )
    )


def approx_daily_reach(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, lg_k: int = 14) -> DataFrame:
    """daily_channel_sales with a sketch-based customer count.

    Customers are estimated with mergeable HyperLogLog sketches (exact in
    their list mode for small days, about 1% standard error for large
    ones), so no per-day set of ids is shuffled; revenue stays exact.
    """
    w = window_sales(sales, cutoff).withColumn("channel", channel("sale_type", "wide"))
    return w.groupBy("sale_date", "channel").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers_approx"),
        F.sum("amount").alias("revenue"),
    )


def _profile(store_col: str, digital_col: str):
    return (
        F.when(F.col(store_col) & F.col(digital_col), F.lit(config.PROFILE_OMNI))
        .when(F.col(store_col), F.lit(config.PROFILE_STORE))
        .when(F.col(digital_col), F.lit(config.PROFILE_DIGITAL))
        .otherwise(F.lit(config.PROFILE_OTHER))
    )


def _per_customer_profile(w: DataFrame, keys: list[str]) -> DataFrame:
    # (customer, keys, sale id) first: the distinct count becomes a plain
    # count, and lines are combined map-side before any shuffle.
    return (
        w.groupBy("customer_id", *keys, "sale_id")
        .agg(
            F.bool_or(is_store("sale_type")).alias("store"),
            F.bool_or(is_digital("sale_type")).alias("digital"),
            F.sum("amount").alias("revenue"),
        )
        .groupBy("customer_id", *keys)
        .agg(
            F.bool_or("store").alias("store"),
            F.bool_or("digital").alias("digital"),
            F.count("*").alias("sales"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("profile", _profile("store", "digital"))
    )


def omni_profiles(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Customers, summed sales and revenue per omnichannel profile over W."""
    per_customer = _per_customer_profile(window_sales(sales, cutoff), [])
    return per_customer.groupBy("profile").agg(
        F.count("*").alias("customers"),
        F.sum("sales").alias("sales"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def omni_profiles_monthly(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Omnichannel profile decided per customer and month, counted per month."""
    w = window_sales(sales, cutoff).withColumn("month", month_start("sale_date"))
    per_customer = _per_customer_profile(w, ["month"])
    return per_customer.groupBy("month", "profile").agg(
        F.count("*").alias("customers"),
        F.sum("sales").alias("sales"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def _per_customer_channel(w: DataFrame, sale_key: tuple[str, ...] = SALE_KEY) -> DataFrame:
    return (
        w.groupBy("customer_id", "channel", *sale_key)
        .agg(F.sum("amount").alias("revenue"))
        .groupBy("customer_id", "channel")
        .agg(F.count("*").alias("sales"), F.sum("revenue").alias("revenue"))
    )


def channel_totals(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "wide", sale_key: tuple[str, ...] = SALE_KEY
) -> DataFrame:
    """Per channel: customers, per-customer sales summed, revenue."""
    return sum_customer_channels(customer_channels(sales, cutoff, taxonomy, sale_key))


def customer_channels(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "wide", sale_key: tuple[str, ...] = SALE_KEY
) -> DataFrame:
    """Per customer and channel: distinct sales and revenue."""
    return _per_customer_channel(window_sales(sales, cutoff).withColumn("channel", channel("sale_type", taxonomy)), sale_key)


def sum_customer_channels(per_customer: DataFrame) -> DataFrame:
    """channel_totals from the rows of customer_channels."""
    return (
        per_customer.groupBy("channel")
        .agg(
            F.count("*").alias("customers"),
            F.sum("sales").alias("sales"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )


def channel_ltv(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "narrow", sale_key: tuple[str, ...] = SALE_KEY
) -> DataFrame:
    """channel_totals (narrow by default) with LTV, frequency and ticket."""
    return with_values(channel_totals(sales, cutoff, taxonomy, sale_key))


def with_values(totals: DataFrame) -> DataFrame:
    """Adds LTV, frequency and ticket to channel_totals."""
    return totals.select(
        "channel",
        "customers",
        "sales",
        "revenue",
        r2("revenue", "customers").alias("ltv"),
        r2("sales", "customers", integral_numerator=True).alias("frequency"),
        r2("revenue", "sales").alias("avg_ticket"),
    )


def channel_ltv_global(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "wide", sale_key: tuple[str, ...] = SALE_KEY
) -> DataFrame:
    """Per channel with each sale id counted once in the channel; by LTV descending."""
    w = window_sales(sales, cutoff).withColumn("channel", channel("sale_type", taxonomy))
    return (
        w.groupBy("channel")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct(*sale_key).alias("sales"),
            F.sum("amount").alias("revenue"),
        )
        .select(
            "channel",
            "customers",
            "sales",
            "revenue",
            r2("revenue", "customers").alias("ltv"),
            r2("sales", "customers", integral_numerator=True).alias("frequency"),
            r2("revenue", "sales").alias("avg_ticket"),
        )
        .orderBy(F.col("ltv").desc_nulls_last(), "channel")
    )


def channel_ltv_all_sales(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "narrow") -> DataFrame:
    """Per channel where anonymous lines count in sales and revenue, not customers."""
    lines = since(valid_sales(sales, identified=False), cutoff).withColumn("channel", channel("sale_type", taxonomy))
    return (
        lines.groupBy("channel")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("sale_id").alias("sales"),
            F.sum("amount").alias("revenue"),
        )
        .select(
            "channel",
            "customers",
            "sales",
            "revenue",
            r2("revenue", "customers").alias("ltv"),
            r2("sales", "customers", integral_numerator=True).alias("frequency"),
        )
        .orderBy(F.col("ltv").desc_nulls_last(), "channel")
    )


def _monthly_channel(sales: DataFrame, cutoff: dt.date, taxonomy: str, sale_key: tuple[str, ...] = SALE_KEY) -> DataFrame:
    w = (
        window_sales(sales, cutoff)
        .withColumn("month", month_start("sale_date"))
        .withColumn("channel", channel("sale_type", taxonomy))
    )
    return w.groupBy("month", "channel").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(*sale_key).alias("sales"),
        F.sum("amount").alias("revenue"),
    )


def channel_ltv_monthly(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "narrow", sale_key: tuple[str, ...] = SALE_KEY
) -> DataFrame:
    """Per month and channel: customers, sales, revenue per customer, frequency, ticket."""
    return (
        _monthly_channel(sales, cutoff, taxonomy, sale_key)
        .select(
            "month",
            "channel",
            "customers",
            "sales",
            r2("revenue", "customers").alias("revenue_per_customer"),
            r2("sales", "customers", integral_numerator=True).alias("frequency"),
            r2("revenue", "sales").alias("avg_ticket"),
        )
        .orderBy("month", "channel")
    )


def channel_ltv_monthly_detail(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, taxonomy: str = "wide", sale_key: tuple[str, ...] = SALE_KEY
) -> DataFrame:
    """channel_ltv_monthly with wide channels, revenue and a 'Jan/2025' label."""
    return (
        _monthly_channel(sales, cutoff, taxonomy, sale_key)
        .select(
            "month",
            en_month_label("month").alias("period"),
            "channel",
            "customers",
            "sales",
            "revenue",
            r2("revenue", "customers").alias("revenue_per_customer"),
            r2("sales", "customers", integral_numerator=True).alias("frequency"),
            r2("revenue", "sales").alias("avg_ticket"),
        )
        .orderBy("month", "channel")
    )


def omni_summary(monthly: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """omni_profiles_monthly summed over the months in [start, end].

    Customers are customer-months. LTV is revenue per customer-month and the
    share is of the kept profiles' revenue; the share window spans at most
    four rows.
    """
    from pyspark.sql import Window

    from crmlens.functions.numeric import safe_ratio

    kept = monthly.filter(F.col("month").between(F.lit(start), F.lit(end))) if start and end else monthly.limit(0)
    per = kept.groupBy("profile").agg(
        F.sum("customers").alias("customers"),
        F.sum("sales").alias("sales"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select(
        "profile",
        "customers",
        "sales",
        "revenue",
        safe_ratio("revenue", "customers").alias("ltv"),
        safe_ratio(F.col("revenue"), total).alias("revenue_share"),
    )


def daily_reach_sketches(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, lg_k: int = 14) -> DataFrame:
    """Per sale date and wide channel: a mergeable HyperLogLog sketch of the
    customers and the exact revenue. Stored once, it answers reach for any
    longer period by merging sketches instead of rescanning lines."""
    w = window_sales(sales, cutoff).withColumn("channel", channel("sale_type", "wide"))
    return w.groupBy("sale_date", "channel").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"), F.sum("amount").alias("revenue")
    )


def approx_monthly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Monthly customers per channel estimated from the union of the daily
    sketches, with exact revenue; a customer active on many days counts once."""
    return daily_sketches.groupBy(month_start("sale_date").alias("month"), "channel").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_approx"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def store_sales(
    sales: DataFrame, stores: DataFrame, uf_regions: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF
) -> DataFrame:
    """Per selling store, over sale lines from the cutoff (anonymous included):
    tickets counted by the true key (store, ticket number), identified
    customers, revenue and revenue per ticket, with the store's format,
    state and region (null for a store missing from the register)."""
    lines = since(valid_sales(sales, identified=False), cutoff)
    per = lines.groupBy("store_id").agg(
        F.count_distinct("sale_id").alias("tickets"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )
    place = stores.select("store_id", "store_name", "store_format", "state").join(
        uf_regions.select("state", "region"), "state", "left"
    )
    return per.join(place, "store_id", "left").select(
        "store_id",
        "store_name",
        "store_format",
        "state",
        "region",
        "tickets",
        "customers",
        "revenue",
        r2("revenue", "tickets").alias("avg_ticket"),
    )
