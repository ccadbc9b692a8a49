"""KPIs for any cut of the sales: by dimensions of the line and of its customer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.functions.numeric import r2
from crmlens.operators.base import until, window_sales
from crmlens.operators.customers import dedupe_customers, standardize_customers
from crmlens.operators.segments import clv_bands, rfm_segments
from crmlens.session import materialize

LINE_DIMENSIONS = ("channel", "category", "store_state")
REGISTER_DIMENSIONS = ("sex", "state", "city", "region")
BEHAVIOUR_DIMENSIONS = ("segment", "value_band")


def _customer_dimensions(
    names: Sequence[str], w: DataFrame, customers: DataFrame, uf_regions: DataFrame, cutoff: dt.date, as_of: dt.date
) -> DataFrame | None:
    """One row per customer with the named dimensions; None when none is of the customer."""
    parts = []
    if any(n in REGISTER_DIMENSIONS for n in names):
        clean = standardize_customers(dedupe_customers(customers), uf_regions)
        parts.append(clean.join(uf_regions.select("state", "region"), "state", "left").select("customer_id", *REGISTER_DIMENSIONS))
    if "segment" in names:
        parts.append(rfm_segments(w, cutoff, as_of).select("customer_id", "segment"))
    if "value_band" in names:
        parts.append(clv_bands(w, cutoff).select("customer_id", F.col("band").alias("value_band")))
    if not parts:
        return None
    joined = reduce(lambda a, b: a.join(b, "customer_id", "full_outer"), parts)
    return materialize(joined.select("customer_id", *[n for n in names if n not in LINE_DIMENSIONS]))


def kpi_drilldown(
    sales: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    uf_regions: DataFrame,
    dims: Sequence[str] = ("region", "segment", "channel"),
    filters: Mapping[str, Sequence[str]] | None = None,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Customers, sales, revenue and their ratios for the grand total (level 0)
    and for each combination of the first 1, 2, ... dimensions.

    ``filters`` keeps the lines whose value of a dimension is listed; segments
    and value bands are those before filtering. Unknown values are null and
    form a group of their own. The lines are first reduced to one row per
    sale, customer and line dimensions, so only these are joined with the
    customers and copied for the subtotals.
    """
    filters = filters or {}
    names = list(dict.fromkeys([*dims, *filters]))
    unknown = set(names) - {*LINE_DIMENSIONS, *REGISTER_DIMENSIONS, *BEHAVIOUR_DIMENSIONS}
    if unknown:
        raise ValueError(f"unknown dimensions: {sorted(unknown)}")
    w = until(window_sales(sales, cutoff), as_of)
    lines = w.withColumn("channel", channel("sale_type", "wide"))
    if "store_state" in names:
        lines = lines.join(stores.select("store_id", F.col("state").alias("store_state")), "store_id", "left")
    found = lines.groupBy("customer_id", "sale_id", *[n for n in names if n in LINE_DIMENSIONS]).agg(F.sum("amount").alias("amount"))
    of_customer = _customer_dimensions(names, w, customers, uf_regions, cutoff, as_of)
    if of_customer is not None:
        found = found.join(of_customer, "customer_id", "left")
    for name, allowed in filters.items():
        found = found.where(F.col(name).isin(*allowed))
    values = [f"value_{i}" for i in range(1, len(dims) + 1)]
    cut = found.select("customer_id", "sale_id", "amount", *[F.col(d).alias(v) for d, v in zip(dims, values)])
    kpis = cut.rollup(*values).agg(
        (len(dims) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("sale_id").alias("sales"),
        F.sum("amount").cast("decimal(28,2)").alias("revenue"),
    )
    return kpis.select(
        "level",
        *values,
        "customers",
        "sales",
        "revenue",
        r2("revenue", "sales").alias("avg_ticket"),
        r2("sales", "customers", integral_numerator=True).alias("frequency"),
        r2("revenue", "customers").alias("ltv"),
    )
