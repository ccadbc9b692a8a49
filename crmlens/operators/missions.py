"""Sets of products that customers often buy together in one ticket."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.operators.base import TRUE_SALE_KEY, window_sales
from crmlens.session import materialize


def purchase_missions(
    sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, min_share: float = 0.001, min_tickets: int = 10
) -> DataFrame:
    """One row per set of two or more products that at least ``min_tickets`` tickets
    and at least ``min_share`` of all tickets of W hold together.

    Lift compares a set's share with the one expected if its products were
    bought independently. Lines without a product code belong to a ticket but
    add no product to it. Sets are grown with Spark's FP-growth, which splits
    the tickets by product, so no task sees them all.
    """
    tickets = materialize(
        window_sales(sales, cutoff).groupBy(*TRUE_SALE_KEY).agg(F.collect_set("product_code").alias("items")).select("items")
    )
    total = tickets.count()
    least = max(min_tickets, int((Decimal(str(min_share)) * total).to_integral_value(ROUND_CEILING)), 1)
    # Half a ticket below the least count, so that rounding cannot move the bound.
    model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(tickets)
    found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("tickets"))
    found = materialize(found.where(F.col("tickets") >= least))

    share = F.col("tickets") / F.lit(total)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share.alias("item_share"))
    sets = found.where(F.size("items") > 1).select(
        F.array_join("items", ",").alias("products"), F.size("items").alias("size"), "tickets", share.alias("share"), F.explode("items").alias("item")
    )
    return (
        sets.join(single, "item")
        .groupBy("products", "size", "tickets", "share")
        .agg(F.product("item_share").alias("independent"))
        .select("products", "size", "tickets", "share", (F.col("share") / F.col("independent")).alias("lift"))
    )
