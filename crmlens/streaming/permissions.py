"""Who may be messaged on which channel, kept current from the stream of
campaign events.

Each micro-batch stores its opt-outs, one row per customer and channel, as its
own partition: a replayed batch replaces what it wrote, so a stop at any point
loses and doubles nothing. The permissions follow from the stored opt-outs and
the customer register; the earliest opt-out counts, in whatever order the
events arrive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmlens.functions.text import clean_email, clean_phone, strip_space
from crmlens.operators.customers import dedupe_customers
from crmlens.sources.schemas import CAMPAIGN_EVENTS

CHANNELS = ("email", "sms", "whatsapp", "push")
OPT_OUTS_DDL = "customer_id string, channel string, unsubscribed_at timestamp, batch_id bigint"


def process_batch(events: DataFrame, batch_id: int, out: str) -> None:
    """Stores the earliest opt-out per customer and channel of one micro-batch."""
    opted_out = events.where(F.col("customer_id").isNotNull() & (F.lower(strip_space(F.col("event_type"))) == "unsubscribed"))
    (
        opted_out.groupBy("customer_id", F.lower(strip_space(F.col("channel"))).alias("channel"))
        .agg(F.min("event_ts").alias("unsubscribed_at"))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{out}/opt_outs")
    )


def start(
    spark: SparkSession,
    source: str,
    out: str,
    batch_bytes: int = 64 << 30,
    file_filter: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the stream over the Parquet files in the folder ``source``, oldest
    first, storing opt-outs and progress under ``out``. With available_now it
    stops by itself once the files present at the start are read."""
    out = out.rstrip("/")
    reader = spark.readStream.schema(CAMPAIGN_EVENTS).option("maxBytesPerTrigger", batch_bytes)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", f"{out}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(lambda events, batch_id: process_batch(events, batch_id, out)).start()


def read_opt_outs(spark: SparkSession, out: str) -> DataFrame:
    """The earliest opt-out per customer and channel over all batches."""
    try:
        stored = spark.read.schema(OPT_OUTS_DDL).parquet(f"{out.rstrip('/')}/opt_outs")
    except AnalysisException:  # nothing stored yet
        stored = spark.createDataFrame([], OPT_OUTS_DDL)
    return stored.groupBy("customer_id", "channel").agg(F.min("unsubscribed_at").alias("unsubscribed_at"))


def contact_permissions(customers: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Status per customer id and message channel: the first that applies of
    anonymized, no_consent, unsubscribed, no_contact and allowed. An unknown
    anonymisation or consent flag counts against contact."""
    register = dedupe_customers(customers).select(
        "customer_id",
        F.coalesce("is_anonymized", F.lit(True)).alias("anonymized"),
        F.coalesce("consent_marketing", F.lit(False)).alias("consent"),
        clean_email(F.col("email")).alias("email"),
        clean_phone(F.col("phone")).alias("phone"),
        F.explode(F.array(*map(F.lit, CHANNELS))).alias("channel"),
    )
    contact = F.when(F.col("channel") == "email", F.col("email")).when(F.col("channel") == "push", "").otherwise(F.col("phone"))
    status = (
        F.when(F.col("anonymized"), "anonymized")
        .when(~F.col("consent"), "no_consent")
        .when(F.col("unsubscribed_at").isNotNull(), "unsubscribed")
        .when(contact.isNull(), "no_contact")
        .otherwise("allowed")
    )
    return register.join(opt_outs, ["customer_id", "channel"], "left").select(
        "customer_id", "channel", status.alias("status"), "unsubscribed_at"
    )
