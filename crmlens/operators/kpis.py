"""Executive reports: headline KPIs for a period and channel set, year over
year comparisons, period series, segment breakdowns and revenue quality.

Period bounds are literals by the time a plan is built, so date filters
reach the Parquet scan. When no period is given, the default (first day of
the latest month with sales to the latest sale date) is read from the
reporting window with one single-column aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.functions.dates import month_start
from crmlens.functions.numeric import pct_change, r2, ratio_or_zero, safe_ratio
from crmlens.operators.base import since, valid_sales, window_sales
from crmlens.operators.filters import closed_months, filter_channels, filter_period, one_year_back


def default_period(daily: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First day of the latest sale month and the latest sale date."""
    row = daily.agg(F.max("sale_date").alias("end")).first()
    end = row["end"] if row else None
    return (end.replace(day=1), end) if end else (None, None)


def latest_period(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> tuple[dt.date | None, dt.date | None]:
    """The default period read straight from W: a one-column maximum, far
    cheaper than building the daily mart first. Same answer, since the daily
    mart covers exactly the days of W."""
    return default_period(window_sales(sales, cutoff))


def resolve_period(daily: DataFrame, start: dt.date | None, end: dt.date | None) -> tuple[dt.date | None, dt.date | None]:
    if start is not None and end is not None:
        return start, end
    d_start, d_end = default_period(daily)
    return start or d_start, end or d_end


def _in_period(col: str, start: dt.date | None, end: dt.date | None) -> Column:
    if start is None or end is None:
        return F.lit(False)
    return F.col(col).between(F.lit(start), F.lit(end))


def monthly_revenue(daily: DataFrame, channels=config.CHANNELS) -> DataFrame:
    """Revenue per calendar year and month of the chosen channels."""
    return (
        filter_channels(daily, channels)
        .groupBy("year", "month")
        .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


def daily_revenue_by_channel(daily: DataFrame, start: dt.date | None, end: dt.date | None, channels=config.CHANNELS) -> DataFrame:
    """Revenue per day and channel inside the period, in date order."""
    return (
        filter_channels(daily.filter(_in_period("sale_date", start, end)), channels)
        .select("sale_date", "channel", "revenue")
        .orderBy("sale_date", "channel")
    )


def dashboard_domain(daily: DataFrame) -> DataFrame:
    """Date range, default period and sorted channel list of the daily mart."""
    agg = daily.agg(
        F.min("sale_date").alias("min_date"),
        F.max("sale_date").alias("max_date"),
        F.array_sort(F.collect_set("channel")).alias("channels"),
    )
    return agg.select(
        "min_date",
        "max_date",
        month_start("max_date").alias("default_start"),
        F.col("max_date").alias("default_end"),
        F.when(F.size("channels") > 0, F.array_join("channels", ",")).alias("channels"),
    )


def _kpi_measures(in_period: Column, suffix: str) -> list[Column]:
    # Sales are distinct sale ids per day and channel, summed: the distinct
    # (day, channel, sale id) triples. Customers are distinct over the period.
    def only(c: str) -> Column:
        return F.when(in_period, F.col(c))

    return [
        F.coalesce(F.sum(only("amount")), F.lit(0)).cast("decimal(28,2)").alias(f"revenue{suffix}"),
        F.count_distinct(only("sale_date"), only("channel"), only("sale_id")).alias(f"sales{suffix}"),
        F.count_distinct(only("customer_id")).alias(f"customers{suffix}"),
    ]


def _kpi_frame(w: DataFrame, periods: dict[str, Column]) -> DataFrame:
    measures = [m for suffix, cond in periods.items() for m in _kpi_measures(cond, suffix)]
    agg = w.agg(*measures)
    for suffix in periods:
        agg = agg.withColumn(f"avg_ticket{suffix}", ratio_or_zero(f"revenue{suffix}", f"sales{suffix}")).withColumn(
            f"frequency{suffix}", ratio_or_zero(f"sales{suffix}", f"customers{suffix}")
        )
    return agg


def _kpi_lines(sales: DataFrame, cutoff: dt.date, channels, bounds: list[tuple]) -> DataFrame:
    w = window_sales(sales, cutoff).withColumn("channel", channel("sale_type", "wide"))
    if not set(config.CHANNELS) <= set(channels):
        w = filter_channels(w, channels)
    ranges = [F.col("sale_date").between(F.lit(s), F.lit(e)) for s, e in bounds if s is not None and e is not None]
    cond = F.lit(False)
    for r in ranges:
        cond = cond | r
    return w.filter(cond)


def executive_kpis(
    sales: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    start: dt.date | None = None,
    end: dt.date | None = None,
    channels=config.CHANNELS,
    daily: DataFrame | None = None,
    legacy_customers: bool = False,
) -> DataFrame:
    """Revenue, sales, active customers, ticket and frequency for one period.

    legacy_customers gives the legacy figure instead of true
    distinct customers: the number of distinct values among the daily
    customer counts of the period (and the frequency derived from it).
    """
    if start is None or end is None:
        start, end = _resolve(sales, cutoff, daily, start, end)
    w = _kpi_lines(sales, cutoff, channels, [(start, end)])
    kpis = _kpi_frame(w, {"": _in_period("sale_date", start, end)})
    if legacy_customers:
        from crmlens.operators.channels import daily_channel_sales

        days = filter_channels(filter_period(daily if daily is not None else daily_channel_sales(sales, cutoff), "sale_date", start, end), channels)
        legacy = days.agg(F.count_distinct("customers")).first()[0]  # one number from the daily mart
        kpis = kpis.withColumn("customers", F.lit(legacy).cast("long")).withColumn(
            "frequency", ratio_or_zero("sales", "customers")
        )
    return kpis.select("revenue", "sales", "customers", "avg_ticket", "frequency")


def _resolve(sales, cutoff, daily, start, end):
    if daily is not None:
        return resolve_period(daily, start, end)
    d_start, d_end = latest_period(sales, cutoff)
    return start or d_start, end or d_end


def executive_kpis_yoy(
    sales: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    start: dt.date | None = None,
    end: dt.date | None = None,
    channels=config.CHANNELS,
    daily: DataFrame | None = None,
) -> DataFrame:
    """executive_kpis for the period and for the same period a year earlier.

    Both periods come from one scan; they may overlap, so each measure has
    its own predicate.
    """
    if start is None or end is None:
        start, end = _resolve(sales, cutoff, daily, start, end)
    p_start = one_year_back(start) if start else None
    p_end = one_year_back(end) if end else None
    w = _kpi_lines(sales, cutoff, channels, [(start, end), (p_start, p_end)])
    agg = _kpi_frame(w, {"": _in_period("sale_date", start, end), "_prior": _in_period("sale_date", p_start, p_end)})
    return agg.select(
        "revenue",
        "revenue_prior",
        pct_change("revenue", "revenue_prior").alias("revenue_change_pct"),
        "sales",
        "sales_prior",
        "customers",
        "customers_prior",
        pct_change("customers", "customers_prior").alias("customers_change_pct"),
        "avg_ticket",
        "avg_ticket_prior",
        pct_change("avg_ticket", "avg_ticket_prior").alias("avg_ticket_change_pct"),
        "frequency",
        "frequency_prior",
        pct_change("frequency", "frequency_prior").alias("frequency_change_pct"),
    )


_YOY_MEASURES = ("revenue", "sales", "customers", "avg_ticket", "frequency")


def mtd_ytd_pacing(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date and year-to-date KPIs against the same windows a year earlier.

    All four periods are measured in one scan with one predicate each (they
    overlap), then unstacked into one row per window.
    """
    windows = (("MTD", as_of.replace(day=1)), ("YTD", as_of.replace(month=1, day=1)))
    periods = {}
    bounds = []
    for name, start in windows:
        prior = (one_year_back(start), one_year_back(as_of))
        periods[f"_{name}"] = _in_period("sale_date", start, as_of)
        periods[f"_{name}_prior"] = _in_period("sale_date", *prior)
        bounds += [(start, as_of), prior]
    agg = _kpi_frame(_kpi_lines(sales, cutoff, config.CHANNELS, bounds), periods)

    def window_row(name: str, start: dt.date):
        cur = {m: F.col(f"{m}_{name}") for m in _YOY_MEASURES}
        pri = {m: F.col(f"{m}_{name}_prior") for m in _YOY_MEASURES}
        return F.struct(
            F.lit(name).alias("pacing_window"),
            F.lit(start).alias("period_start"),
            F.lit(as_of).alias("period_end"),
            cur["revenue"].alias("revenue"),
            pri["revenue"].alias("revenue_prior"),
            pct_change(cur["revenue"], pri["revenue"]).alias("revenue_change_pct"),
            cur["sales"].alias("sales"),
            pri["sales"].alias("sales_prior"),
            cur["customers"].alias("customers"),
            pri["customers"].alias("customers_prior"),
            pct_change(cur["customers"], pri["customers"]).alias("customers_change_pct"),
            cur["avg_ticket"].alias("avg_ticket"),
            pri["avg_ticket"].alias("avg_ticket_prior"),
            pct_change(cur["avg_ticket"], pri["avg_ticket"]).alias("avg_ticket_change_pct"),
            cur["frequency"].alias("frequency"),
            pri["frequency"].alias("frequency_prior"),
            pct_change(cur["frequency"], pri["frequency"]).alias("frequency_change_pct"),
        )

    rows = F.explode(F.array(*[window_row(name, start) for name, start in windows]))
    return agg.select(rows.alias("w")).select("w.*")


def monthly_revenue_yoy(daily: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Revenue of each closed month against the same month a year earlier."""
    monthly = daily.groupBy(month_start("sale_date").alias("month")).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    prior = monthly.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("revenue_prior"))
    return (
        monthly.filter(F.col("month") < month_start(F.lit(as_of)))
        .join(prior, "month", "left")
        .select("month", "revenue", "revenue_prior", pct_change("revenue", "revenue_prior", zero_default=False).alias("change_pct"))
    )


_GRAINS = {"day": ("day", 0), "week": ("week", 0), "month": ("month", 1), "quarter": ("quarter", 3), "year": ("year", 12)}


def _previous_period_start(col: Column, grain: str) -> Column:
    if grain == "day":
        return F.date_sub(col, 1)
    if grain == "week":
        return F.date_sub(col, 7)
    return F.add_months(col, -_GRAINS[grain][1])


def period_kpis(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, grain: str = "month") -> DataFrame:
    """KPIs per day, week (from Monday), month, quarter or year, against the previous period."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}")
    start = F.to_date(F.date_trunc(grain, F.col("sale_date").cast("timestamp")))
    per = (
        window_sales(sales, cutoff)
        .groupBy(start.alias("period_start"))
        .agg(
            F.sum("amount").alias("revenue"),
            F.count_distinct("sale_id").alias("sales"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    prior = per.select(
        F.col("period_start").alias("prior_start"), F.col("revenue").alias("revenue_prior")
    )
    return (
        per.join(prior, _previous_period_start(per.period_start, grain) == prior.prior_start, "left")
        .select(
            "period_start",
            "revenue",
            "sales",
            "customers",
            safe_ratio("revenue", "sales").alias("avg_ticket"),
            safe_ratio("sales", "customers").alias("frequency"),
            "revenue_prior",
            pct_change("revenue", "revenue_prior", zero_default=False).alias("change_pct"),
        )
    )


def segment_kpis(sales: DataFrame, stores: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """KPIs per value of channel, category and store state, plus a grand total,
    from one scan with grouping sets."""
    store_state = stores.select("store_id", F.col("state").alias("store_state"))
    w = (
        window_sales(sales, cutoff)
        .withColumn("channel", channel("sale_type", "wide"))
        .join(store_state, "store_id", "left")
    )
    dims = ["channel", "category", "store_state"]
    grouped = w.groupingSets([[d] for d in dims] + [[]], *dims).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("sale_id").alias("sales"),
        F.sum("amount").alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bit i (from the left) is 1 when dims[i] is not grouped.
    n = len(dims)
    dimension = F.lit("total")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        mask = (2 ** n - 1) ^ (1 << (n - 1 - i))
        dimension = F.when(F.col("gid") == mask, F.lit(d)).otherwise(dimension)
        value = F.when(F.col("gid") == mask, F.col(d)).otherwise(value)
    return grouped.select(
        dimension.alias("dimension"),
        value.alias("value"),
        "customers",
        "sales",
        "revenue",
        r2("revenue", "sales").alias("avg_ticket"),
        r2("sales", "customers", integral_numerator=True).alias("frequency"),
        r2("revenue", "customers").alias("ltv"),
    )


def net_revenue(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Gross sales, returns and net revenue per month, anonymous lines included."""
    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("record_type") == kind, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    per = (
        since(sales, cutoff)
        .groupBy(month_start("sale_date").alias("month"))
        .agg(total(config.SALE).alias("gross_revenue"), total(config.RETURN).alias("returns"))
    )
    return per.select(
        "month",
        "gross_revenue",
        "returns",
        (F.col("gross_revenue") - F.col("returns")).cast("decimal(28,2)").alias("net_revenue"),
        F.when(F.col("gross_revenue") > 0, F.col("returns").cast("double") / F.col("gross_revenue").cast("double")).alias(
            "return_rate"
        ),
    )


def identified_sales_share(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Per month, the share of sales and revenue that carry a customer id."""
    known = F.col("customer_id").isNotNull()
    per = (
        since(valid_sales(sales, identified=False), cutoff)
        .groupBy(month_start("sale_date").alias("month"))
        .agg(
            F.count_distinct("sale_id").alias("sales"),
            F.count_distinct(F.when(known, F.col("sale_id"))).alias("identified_sales"),
            F.sum("amount").cast("decimal(28,2)").alias("revenue"),
            F.coalesce(F.sum(F.when(known, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("identified_revenue"),
        )
    )
    return per.select(
        "month",
        "sales",
        "identified_sales",
        safe_ratio("identified_sales", "sales").alias("sales_share"),
        "revenue",
        "identified_revenue",
        safe_ratio("identified_revenue", "revenue").alias("revenue_share"),
    )


def channel_summary(ltv: DataFrame) -> DataFrame:
    """channel_ltv plus each channel's revenue share in percent, one decimal, ties to even.

    The share window spans the five channel rows only.
    """
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.bround(F.col("revenue").cast("double") / total.cast("double") * 100.0, 1))
    return ltv.withColumn("revenue_share_pct", share)


def channel_metric_trend(monthly: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """One row per closed month, named channel and metric of channel_ltv_monthly."""
    from crmlens.functions.dates import en_short_month_label

    kept = filter_channels(closed_months(monthly, as_of), exclude=[config.OTHER])
    long = kept.unpivot(
        ["month", "channel"],
        ["revenue_per_customer", "frequency", "avg_ticket"],
        "metric",
        "metric_value",
    )
    return long.select(
        "month",
        en_short_month_label("month").alias("period"),
        "channel",
        "metric",
        F.col("metric_value").cast("decimal(18,2)").alias("metric_value"),
    ).orderBy("channel", "metric", "month")
