"""The customer profile: everything known about a person in one row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.text import strip_space
from crmlens.operators.base import customer_facts
from crmlens.operators.customers import dedupe_customers, standardize_customers
from crmlens.operators.segments import churn_status, clv_bands, dominant_channel, rfm_segments
from crmlens.session import materialize


def customer_360(
    sales: DataFrame,
    register: DataFrame,
    events: DataFrame,
    uf_regions: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """One row per customer id of the register or of the sales, with register
    data, value, segment, churn status, main channel and campaign response.

    Every part has one row per customer id, so all joins share the shuffle by
    customer id and none multiplies rows.
    """
    latest = dedupe_customers(register)
    clean = standardize_customers(latest, uf_regions).select("customer_id", "sex", "state", "city", "email", "phone")
    may_contact = F.coalesce("consent_marketing", F.lit(False)) & ~F.coalesce("is_anonymized", F.lit(True))
    people = (
        latest.select("customer_id", "birth_date", "consent_marketing", "is_anonymized")
        .join(clean, "customer_id")
        .select(
            "customer_id",
            F.lit(True).alias("registered"),
            "sex",
            (F.lit(as_of.year) - F.year("birth_date")).alias("age"),
            "state",
            "city",
            (may_contact & F.coalesce("email", "phone").isNotNull()).alias("contactable"),
        )
    )
    facts = materialize(
        customer_facts(sales, as_of).select("customer_id", "first_purchase", "last_purchase", "sales", "revenue")
    )
    kind = F.lower(strip_space(F.col("event_type")))
    contacts = (
        events.select("event_id", "customer_id", kind.alias("kind"))
        .dropDuplicates(["event_id"])
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("kind") == "sent").alias("messages"),
            F.count_if(F.col("kind").isin("clicked", "converted")).alias("responses"),
        )
    )
    return (
        people.join(facts, "customer_id", "full_outer")
        .join(rfm_segments(sales, cutoff, as_of).select("customer_id", "segment"), "customer_id", "left")
        .join(clv_bands(sales, cutoff).select("customer_id", F.col("band").alias("value_band")), "customer_id", "left")
        .join(churn_status(facts, as_of).select("customer_id", F.col("status").alias("churn_status")), "customer_id", "left")
        .join(dominant_channel(sales, cutoff).select("customer_id", "dominant_channel"), "customer_id", "left")
        .join(contacts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("registered", F.lit(False)).alias("registered"),
            "sex",
            "age",
            "state",
            "city",
            F.coalesce("contactable", F.lit(False)).alias("contactable"),
            "first_purchase",
            "last_purchase",
            F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            "segment",
            "value_band",
            "churn_status",
            "dominant_channel",
            F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.coalesce("responses", F.lit(0)).cast("long").alias("responses"),
        )
    )
