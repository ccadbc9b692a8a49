"""Customer segmentation: RFM scores and segments, value bands, ABC curve,
revenue concentration, churn status, repurchase, promotion sensitivity,
category breadth, dominant channel and high-quality customers.

Per-customer tables are built with aggregations keyed by customer_id.
Scores and bands that depend on a customer's place among all customers
compare the customer's value with a few exact boundary values (see
``ranking``). The per-customer table is checkpointed first, since finding the
boundaries and scoring both read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.functions.numeric import safe_ratio
from crmlens.functions.text import strip_space
from crmlens.operators.base import customer_facts, per_customer, until, window_sales
from crmlens.operators.customers import dedupe_customers
from crmlens.operators.ranking import boundaries_reached, share_boundaries, with_descending_positions
from crmlens.session import materialize


SCORE_SHARES = (0.2, 0.4, 0.6, 0.8)


def _segment(r: Column, f: Column) -> Column:
    expr = None
    for name, rs, fs in config.RFM_GRID:
        cond = r.isin(*rs) & f.isin(*fs)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _scored(base: DataFrame) -> DataFrame:
    """RFM scores and segment for a stored table of (customer_id, recency,
    frequency, monetary)."""
    scored = base.withColumn("_neg_recency", -F.col("recency"))
    found = share_boundaries(scored, dict.fromkeys(("_neg_recency", "frequency", "monetary"), SCORE_SHARES))
    r, f, m = (F.lit(1) + boundaries_reached(value, boundaries) for value, boundaries in found.items())
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        _segment(r, f).alias("segment"),
    )


def rfm_segments(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 and the implied segment.

    A score is 1 + floor(5 * share of customers strictly worse), so equal
    values always get equal scores.
    """
    base = materialize(
        per_customer(until(window_sales(sales, cutoff), as_of)).select(
            "customer_id",
            F.datediff(F.lit(as_of), "last_purchase").alias("recency"),
            F.col("sales").alias("frequency"),
            F.col("revenue").alias("monetary"),
        )
    )
    return _scored(base)


def rfm_transitions(
    sales: DataFrame,
    before: dt.date = dt.date(2025, 12, 31),
    after: dt.date = config.DEFAULT_AS_OF,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
) -> DataFrame:
    """Customers per (segment at before, segment at after); null when absent.

    Both dates' recency, frequency and value come from one scan with
    conditional aggregates, stored once; each date is then scored alone.
    """
    if before > after:
        raise ValueError("before must not be later than after")
    early = F.col("sale_date") <= F.lit(before)
    per = materialize(
        until(window_sales(sales, cutoff), after)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_after"),
            F.count_distinct("sale_id").alias("frequency_after"),
            F.sum("amount").cast("decimal(28,2)").alias("monetary_after"),
            F.max(F.when(early, F.col("sale_date"))).alias("last_before"),
            F.count_distinct(F.when(early, F.col("sale_id"))).alias("frequency_before"),
            F.sum(F.when(early, F.col("amount"))).cast("decimal(28,2)").alias("monetary_before"),
        )
    )

    def at(suffix: str, day: dt.date) -> DataFrame:
        return per.filter(F.col(f"last_{suffix}").isNotNull()).select(
            "customer_id",
            F.datediff(F.lit(day), f"last_{suffix}").alias("recency"),
            F.col(f"frequency_{suffix}").alias("frequency"),
            F.col(f"monetary_{suffix}").alias("monetary"),
        )

    old = _scored(at("before", before)).select("customer_id", F.col("segment").alias("old_segment"))
    new = _scored(at("after", after)).select("customer_id", F.col("segment").alias("new_segment"))
    return (
        old.join(new, "customer_id", "full_outer")
        .groupBy("old_segment", "new_segment")
        .agg(F.count("*").alias("customers"))
    )


def _with_band(customers: DataFrame) -> DataFrame:
    """Adds each customer's value band by the share of customers with strictly less revenue."""
    boundaries = share_boundaries(customers, {"revenue": [share for share, _ in config.CLV_BANDS]})["revenue"]
    names = F.array(*[F.lit(name) for _, name in config.CLV_BANDS], F.lit(config.CLV_TOP_BAND))
    return customers.withColumn("band", F.get(names, boundaries_reached("revenue", boundaries)))


def clv_bands(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Value band per customer by the share of customers with strictly less revenue."""
    base = materialize(per_customer(window_sales(sales, cutoff)).select("customer_id", "revenue"))
    return _with_band(base)


def _measure(w: DataFrame, measure: str) -> DataFrame:
    if measure == "revenue":
        value = F.sum("amount")
    elif measure == "margin":
        value = F.coalesce(F.sum(F.col("amount") - F.col("cost_amount")), F.lit(0))
    else:
        raise ValueError("measure must be 'revenue' or 'margin'")
    return w.groupBy("customer_id").agg(value.cast("decimal(28,2)").alias("measure_value"))


def abc_curve(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, measure: str = "revenue") -> DataFrame:
    """ABC class per customer by cumulative share of revenue or margin."""
    base = materialize(_measure(window_sales(sales, cutoff), measure))
    ranked = with_descending_positions(base, "measure_value", "customer_id")
    cum = safe_ratio("running", "total")
    before = safe_ratio(F.col("running") - F.col("measure_value"), F.col("total"))
    abc = (
        F.when(F.col("measure_value") <= 0, F.lit("C"))
        .when(before < 0.80, F.lit("A"))
        .when(before < 0.95, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select("customer_id", "measure_value", "position", cum.alias("cum_share"), abc.alias("abc"))


def revenue_concentration(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, tops=(10, 20, 30)) -> DataFrame:
    """Revenue share of the top 10, 20 and 30 percent of customers."""
    base = materialize(per_customer(window_sales(sales, cutoff)).select("customer_id", "revenue"))
    ranked = with_descending_positions(base, "revenue", "customer_id")

    def group_size(p: int) -> Column:
        return F.ceil(F.lit(p) * F.col("n_total") / F.lit(100))

    agg = ranked.agg(
        F.max("total").alias("total"),
        *[F.count_if(F.col("position") <= group_size(p)).alias(f"c{p}") for p in tops],
        *[F.coalesce(F.sum(F.when(F.col("position") <= group_size(p), F.col("revenue"))), F.lit(0)).alias(f"r{p}") for p in tops],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(p).alias("top_pct"), F.col(f"c{p}").alias("customers"), F.col(f"r{p}").alias("revenue"))
                for p in tops
            ]
        )
    )
    return agg.select(rows.alias("t"), "total").select(
        F.col("t.top_pct").cast("int").alias("top_pct"),
        F.col("t.customers").cast("long").alias("customers"),
        F.col("t.revenue").cast("decimal(28,2)").alias("revenue"),
        safe_ratio("t.revenue", "total").alias("revenue_share"),
    )


def customer_revenue_quantiles(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, qs=(0.50, 0.80, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Approximate revenue percentiles of customers, from a fixed-size sketch."""
    per = per_customer(window_sales(sales, cutoff)).select("revenue")
    agg = per.agg(F.percentile_approx("revenue", list(qs), accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "revenue")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def churn_label(
    days: Column, risk_days: int = config.DEFAULT_RISK_DAYS, churn_days: int = config.DEFAULT_CHURN_DAYS
) -> Column:
    """active / at_risk / churned by the number of days since the last purchase."""
    return F.when(days >= churn_days, F.lit("churned")).when(days >= risk_days, F.lit("at_risk")).otherwise(F.lit("active"))


def churn_status(
    facts: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
    risk_days: int = config.DEFAULT_RISK_DAYS,
    churn_days: int = config.DEFAULT_CHURN_DAYS,
) -> DataFrame:
    """active / at_risk / churned by days since the last purchase."""
    days = F.datediff(F.lit(as_of), "last_purchase")
    status = churn_label(days, risk_days, churn_days)
    return facts.select("customer_id", "last_purchase", days.cast("int").alias("days_since"), status.alias("status"))


def _repurchase_band(sales_col: Column) -> Column:
    return (
        F.when(sales_col >= 5, F.lit(config.RECURRING))
        .when(sales_col >= 2, F.lit(config.OCCASIONAL))
        .otherwise(F.lit(config.ONE_TIMER))
    )


def repurchase_rate(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Customers and share per repurchase band (one-timer, occasional, recurring)."""
    per = per_customer(window_sales(sales, cutoff)).groupBy(_repurchase_band(F.col("sales")).alias("band")).agg(
        F.count("*").alias("customers")
    )
    return per.select("band", "customers", safe_ratio(F.col("customers"), F.sum("customers").over(Window.partitionBy())).alias("share"))


def promo_sensitivity(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Share of each customer's revenue bought with a discount."""
    discounted = F.coalesce(F.col("discount"), F.lit(0)) > 0
    per = window_sales(sales, cutoff).groupBy("customer_id").agg(
        F.sum("amount").alias("revenue"),
        F.sum(F.when(discounted, F.col("amount")).otherwise(F.lit(0))).cast("decimal(28,2)").alias("discounted_revenue"),
        F.count("*").alias("lines"),
        F.count_if(discounted).alias("discounted_lines"),
    )
    return per.select(
        "customer_id",
        "revenue",
        "discounted_revenue",
        safe_ratio("discounted_revenue", "revenue").alias("promo_share"),
        "lines",
        "discounted_lines",
    )


def category_breadth(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Single- against multi-category customers, categories compared trimmed and upper-cased."""
    per = window_sales(sales, cutoff).groupBy("customer_id").agg(
        F.count_distinct(F.upper(strip_space(F.col("category")))).alias("categories"),
        F.sum("amount").alias("revenue"),
    )
    breadth = F.when(F.col("categories") >= 2, F.lit("multi")).when(F.col("categories") == 1, F.lit("single")).otherwise(F.lit("unknown"))
    return per.groupBy(breadth.alias("breadth")).agg(
        F.count("*").alias("customers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.avg("categories").alias("avg_categories"),
    )


def dominant_channel(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Each customer's highest-revenue wide channel (ties to the smaller name) and its share."""
    per_channel = (
        window_sales(sales, cutoff)
        .groupBy("customer_id", channel("sale_type", "wide").alias("channel"))
        .agg(F.sum("amount").alias("revenue"))
    )
    best = F.min(F.struct((-F.col("revenue")).alias("neg"), F.col("channel"), F.col("revenue"))).alias("best")
    per = per_channel.groupBy("customer_id").agg(best, F.sum("revenue").alias("total"), F.count("*").alias("channels"))
    return per.select(
        "customer_id",
        F.col("best.channel").alias("dominant_channel"),
        F.col("best.revenue").cast("decimal(28,2)").alias("channel_revenue"),
        safe_ratio("best.revenue", "total").alias("revenue_share"),
        "channels",
    )


def quality_customers(
    sales: DataFrame,
    customers: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
    max_promo_share: float = 0.3,
) -> DataFrame:
    """High band, recurring, low promotion share, opted in, not anonymised, active.

    Band, repurchase count and promotion share all come from one
    per-customer aggregation of W (stored once), the same figures
    clv_bands, repurchase_rate and promo_sensitivity report.
    """
    discounted = F.coalesce(F.col("discount"), F.lit(0)) > 0
    per = materialize(
        window_sales(sales, cutoff)
        .groupBy("customer_id")
        .agg(
            F.sum("amount").cast("decimal(28,2)").alias("revenue"),
            F.count_distinct("sale_id").alias("sales"),
            F.sum(F.when(discounted, F.col("amount")).otherwise(F.lit(0))).alias("discounted_revenue"),
        )
    )
    promo = safe_ratio("discounted_revenue", "revenue")
    kept = _with_band(per).filter(
        F.col("band").isin("alto", config.CLV_TOP_BAND)
        & (F.col("sales") >= 5)
        & promo.isNotNull()
        & (promo < max_promo_share)
    )
    register = dedupe_customers(customers).filter(
        (F.col("consent_marketing") == F.lit(True)) & (F.col("is_anonymized") == F.lit(False))
    ).select("customer_id")
    active = churn_status(customer_facts(sales, as_of), as_of).filter(F.col("status") == "active").select(
        "customer_id", "last_purchase"
    )
    return (
        kept.join(register, "customer_id", "left_semi")
        .join(active, "customer_id")
        .select("customer_id", "revenue", "band", "sales", promo.alias("promo_share"), "last_purchase")
    )
