"""VIP customers: the top customers by revenue, as listed and exported.

The top-k is a bounded ``orderBy().limit(k)``, planned as a per-partition
top-k followed by a single merge of at most k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.numeric import r2
from crmlens.operators.base import per_customer, window_sales



def _vip_order():
    return (F.col("revenue").desc(), F.col("customer_id").asc())


def vip_customers(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, k: int = config.DEFAULT_VIP_K) -> DataFrame:
    """The k customers of W with the highest revenue; ties by customer id.

    Placeholder ids are customers like any other here.
    """
    return top_customers(per_customer(window_sales(sales, cutoff)), k)


def top_customers(totals: DataFrame, k: int = config.DEFAULT_VIP_K) -> DataFrame:
    """vip_customers from the rows of per_customer."""
    return (
        totals.select("customer_id", F.col("sales").alias("frequency"), "revenue", "last_purchase")
        .orderBy(*_vip_order())
        .limit(k)
    )


def vip_list(vips: DataFrame) -> DataFrame:
    """Adds ticket per purchase and a dd/MM/yyyy last purchase label."""
    return vips.select(
        "customer_id",
        "frequency",
        "revenue",
        "last_purchase",
        r2("revenue", "frequency").alias("avg_ticket"),
        F.date_format("last_purchase", "dd/MM/yyyy").alias("last_purchase_label"),
    ).orderBy(*_vip_order())


def without_anonymized(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Drops every id that any register row marks as anonymised; nothing is
    put in their place."""
    erased = customers.filter(F.col("is_anonymized") == F.lit(True)).select("customer_id")
    return rows.join(erased, "customer_id", "left_anti").orderBy(*_vip_order())
