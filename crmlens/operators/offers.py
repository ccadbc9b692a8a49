"""Cross-sell offers: products that buyers of a customer's own products often
buy as well."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.operators.base import window_sales
from crmlens.operators.components import join_figures
from crmlens.operators.customers import dedupe_customers
from crmlens.session import materialize

PRODUCTS_AT_ONCE = 500


def _digits(number: Column) -> Column:
    """The number of binary digits of a positive number."""
    return F.length(F.bin(number))


def confidences(baskets: DataFrame, min_buyers: int) -> DataFrame:
    """For each product that at least min_buyers customers bought, the other
    products they bought: ``confidence`` is the share of its buyers who did,
    ``place`` the rank by it from 1 (ties to the smaller code).

    Baskets are sorted product lists, one per customer. Very large ones, such
    as a till placeholder's, are counted in slices by several tasks, and pairs
    are summed up before they are shuffled.
    """
    slices = baskets.select(
        "customer_id", "products", F.explode(F.sequence(F.lit(1), F.size("products"), F.lit(PRODUCTS_AT_ONCE))).alias("start")
    ).repartition("customer_id", "start")
    both = (
        slices.select("products", F.explode(F.slice("products", F.col("start"), PRODUCTS_AT_ONCE)).alias("product"))
        .select("product", F.explode("products").alias("other"))
        .groupBy("product", "other")
        .agg(F.count("*").alias("both"))
    )
    # A product comes first among its own companions, with all of its buyers.
    itself = F.col("product") == F.col("other")
    ranked = Window.partitionBy("product").orderBy(itself.desc(), F.desc("both"), "other")
    return (
        both.withColumns({"buyers": F.first("both").over(ranked), "place": F.row_number().over(ranked) - 1})
        .where((F.col("place") > 0) & (F.col("buyers") >= min_buyers))
        .select("product", "other", (F.col("both") / F.col("buyers")).alias("confidence"), "place")
    )


def product_offers(
    sales: DataFrame,
    customers: DataFrame,
    offers: int = 3,
    min_buyers: int = 20,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
) -> DataFrame:
    """The best products not yet bought, for each customer who may be contacted:
    scored by the greatest confidence over the products the customer bought,
    with the product that gives it. Anonymised customers and those without
    marketing consent get none.

    Of a product's companions a customer with m products can need only the
    first m - 1 + offers, since no more than m - 1 of them are bought already.
    The companions are therefore joined in lists of 1, 3, 7, ... products, and
    each customer takes the shortest list that is long enough.
    """
    baskets = materialize(
        window_sales(sales, cutoff).groupBy("customer_id").agg(F.array_sort(F.collect_set("product_code")).alias("products"))
    )
    contactable = dedupe_customers(customers).where("is_anonymized = false AND consent_marketing = true").select("customer_id")
    wanted = materialize(
        baskets.join(contactable, "customer_id", "left_semi").withColumn("list", _digits(F.size("products") - 1 + offers))
    )
    longest = wanted.agg(F.max("list")).first()[0] or 0
    listed = (
        confidences(baskets, min_buyers)
        .where(_digits(F.col("place")) <= longest)
        .select("product", "other", "confidence", F.explode(F.sequence(_digits(F.col("place")), F.lit(longest))).alias("list"))
    )
    bought = wanted.select("customer_id", "list", F.explode("products").alias("product"))
    reason = F.struct((-F.col("confidence")).alias("order"), F.col("product").alias("because_of"))
    companions = bought.withColumn("_spread", F.hash("product", "list")).join(
        listed.withColumn("_spread", F.hash("product", "list")), ["product", "list", "_spread"]
    )
    candidates = companions.select("customer_id", F.col("other").alias("product_code"), reason.alias("reason"))
    known = bought.select("customer_id", F.col("product").alias("product_code"), F.lit(True).alias("bought"))
    best = Window.partitionBy("customer_id").orderBy("reason.order", "product_code")
    return (
        candidates.unionByName(known, allowMissingColumns=True)
        .groupBy("customer_id", "product_code")
        .agg(F.min("reason").alias("reason"), F.count("bought").alias("bought"))
        .where("bought = 0")
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= offers)
        .select("customer_id", "position", "product_code", (-F.col("reason.order")).alias("score"), "reason.because_of")
    )
