"""CRM campaign engagement from message events.

Re-sent events repeat the whole row, so every count is over distinct event
ids, and revenue is summed once per conversion event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.numeric import safe_ratio
from crmlens.functions.text import strip_space
from crmlens.operators.base import valid_sales

EVENT_TYPES = ("sent", "opened", "clicked", "converted", "bounced", "unsubscribed")


def campaign_engagement(events: DataFrame) -> DataFrame:
    """Sends, opens, clicks, conversions, bounces, opt-outs, reach, rates and revenue per campaign."""
    # One row per event id (copies are identical); a shuffle on event_id,
    # which is spread evenly whatever the campaign sizes.
    unique = events.select(
        "event_id",
        "campaign_id",
        "customer_id",
        F.lower(strip_space(F.col("event_type"))).alias("kind"),
        "revenue",
    ).dropDuplicates(["event_id"])

    def of(kind: str) -> Column:
        return F.col("kind") == kind

    per = unique.groupBy("campaign_id").agg(
        *[F.count_if(of(k)).alias(k) for k in EVENT_TYPES],
        F.count_distinct(F.when(of("sent"), F.col("customer_id"))).alias("reach"),
        F.coalesce(F.sum(F.when(of("converted"), F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    return per.select(
        "campaign_id",
        *EVENT_TYPES,
        "reach",
        safe_ratio("opened", "sent").alias("open_rate"),
        safe_ratio("clicked", "sent").alias("click_rate"),
        safe_ratio("converted", "sent").alias("conversion_rate"),
        "revenue",
    )


def campaign_device_engagement(events: DataFrame) -> DataFrame:
    """Sends, opens, clicks and conversions per campaign and device, the
    device read from the event's JSON tracking payload (null when absent)."""
    unique = events.select(
        "event_id",
        "campaign_id",
        F.get_json_object("payload", "$.device").alias("device"),
        F.lower(strip_space(F.col("event_type"))).alias("kind"),
    ).dropDuplicates(["event_id"])
    kinds = ("sent", "opened", "clicked", "converted")
    per = unique.groupBy("campaign_id", "device").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    return per.select(
        "campaign_id",
        "device",
        *kinds,
        safe_ratio("opened", "sent").alias("open_rate"),
        safe_ratio("clicked", "sent").alias("click_rate"),
        safe_ratio("converted", "sent").alias("conversion_rate"),
    )


def campaign_attribution(
    sales: DataFrame, events: DataFrame, window_days: int = 7, churn_days: int = config.DEFAULT_CHURN_DAYS
) -> DataFrame:
    """Purchase days and revenue credited to the campaign whose message the
    customer last received 1 to window_days days before, per campaign.

    Purchases and messages are first reduced to one row per customer and day.
    One window over a customer's days then finds both the last message and the
    previous purchase, so nothing is joined and a heavy customer id has as many
    rows as the calendar has days.
    """
    unique = events.select(
        "event_id", "campaign_id", "customer_id", "event_ts", F.lower(strip_space(F.col("event_type"))).alias("kind")
    ).dropDuplicates(["event_id"])
    is_message = (F.col("kind") == "sent") & F.col("customer_id").isNotNull()
    utc_day = F.floor(F.unix_seconds("event_ts") / 86400).cast("int")
    messages = (
        unique.where(is_message)
        .groupBy("customer_id", utc_day.alias("day"))
        .agg(F.max(F.struct("event_ts", "event_id", "campaign_id")).alias("message"))
    )
    purchases = (
        valid_sales(sales)
        .groupBy("customer_id", F.unix_date("sale_date").alias("day"))
        .agg(F.sum("amount").alias("revenue"))
    )
    days = Window.partitionBy("customer_id").orderBy("day")
    bought = F.when(F.col("revenue").isNotNull(), F.col("day"))
    credited = (
        purchases.unionByName(messages, allowMissingColumns=True)
        .withColumn("campaign_id", F.max("message").over(days.rangeBetween(-window_days, -1))["campaign_id"])
        .withColumn("previous", F.max(bought).over(days.rangeBetween(Window.unboundedPreceding, -1)))
        .where("revenue IS NOT NULL AND campaign_id IS NOT NULL")
        .groupBy("campaign_id", "customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.sum("revenue").alias("revenue"),
            F.max(F.col("day") - F.col("previous") > churn_days).alias("won_back"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("purchase_days").alias("purchase_days"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.count_if("won_back").alias("reactivated_customers"),
        )
    )
    reached = unique.groupBy("campaign_id").agg(
        F.count_distinct(F.when(is_message, F.col("customer_id"))).alias("reached")
    )
    return (
        reached.join(credited, "campaign_id", "left")
        .select("campaign_id", "reached", "buyers", "purchase_days", "revenue", "reactivated_customers")
        .fillna(0)
    )
