"""Alerts on customers who become at risk, churn or come back, kept current
from the stream of sale lines.

Each micro-batch stores the purchase days it brings, then works out anew the
status changes of the customers it touched. Changes that only time brings are
stored with the day on which they fall due, so they are raised on that day
without another line from the customer; a purchase that arrives before or after
then replaces them. Of each customer, readers take the latest batch's changes.

A batch writes only partitions of its own, which a replay replaces: a stop at
any point loses and doubles nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmlens import config
from crmlens.operators.base import valid_sales
from crmlens.sources.marts import read_table
from crmlens.sources.schemas import SALE_RECORDS

DAYS_DDL = "customer_id string, sale_date date, batch_id bigint"
CHANGE = "struct<changed_on: date, status: string, previous_status: string, last_purchase: date>"
CHANGES_DDL = f"customer_id string, changes array<{CHANGE}>, batch_id bigint"


def _change(day: Column, status: str, previous: Column, last_purchase: Column) -> Column:
    return F.struct(
        day.alias("changed_on"), F.lit(status).alias("status"), previous.alias("previous_status"), last_purchase.alias("last_purchase")
    )


def status_changes(
    days: DataFrame, risk_days: int = config.DEFAULT_RISK_DAYS, churn_days: int = config.DEFAULT_CHURN_DAYS
) -> DataFrame:
    """All status changes per customer of (customer_id, sale_date) rows, the
    future ones included that happen unless the customer buys again.

    Repeated rows and their order make no difference. A customer's days are
    bounded by the calendar, however many lines there are.
    """
    if not 0 < risk_days < churn_days:
        raise ValueError("risk_days must be above 0 and below churn_days")
    none = F.lit(None).cast("string")

    def after(day: Column, i: Column) -> Column:
        """What a purchase day brings: a return to active, then the changes due if no purchase follows in time."""
        gap = F.datediff(day, F.get("days", i - 1))
        wait = F.datediff(F.get("days", i + 1), day)  # null after the last purchase
        before = F.when(gap > churn_days, "churned").when(gap > risk_days, "at_risk").otherwise(none)
        return F.array_compact(
            F.array(
                F.when((i == 0) | (gap > risk_days), _change(day, "active", before, day)),
                F.when(wait.isNull() | (wait > risk_days), _change(F.date_add(day, risk_days), "at_risk", F.lit("active"), day)),
                F.when(wait.isNull() | (wait > churn_days), _change(F.date_add(day, churn_days), "churned", F.lit("at_risk"), day)),
            )
        )

    per_customer = days.groupBy("customer_id").agg(F.array_sort(F.collect_set("sale_date")).alias("days"))
    return per_customer.select("customer_id", F.flatten(F.transform("days", after)).cast(f"array<{CHANGE}>").alias("changes"))


def process_batch(lines: DataFrame, batch_id: int, out: str, risk_days: int, churn_days: int) -> None:
    """Stores one micro-batch's purchase days and the changes of its customers."""

    def store(rows: DataFrame, name: str) -> None:
        writer = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/{name}")

    dated = valid_sales(lines).where(F.col("sale_date").isNotNull())
    store(dated.select("customer_id", "sale_date").distinct(), "days")
    days = read_table(lines.sparkSession, f"{out}/days", DAYS_DDL, "parquet")
    touched = days.where(F.col("batch_id") == batch_id).select("customer_id").distinct()
    store(status_changes(days.join(touched, "customer_id", "left_semi"), risk_days, churn_days), "changes")


def start(
    spark: SparkSession,
    source: str,
    out: str,
    risk_days: int = config.DEFAULT_RISK_DAYS,
    churn_days: int = config.DEFAULT_CHURN_DAYS,
    batch_bytes: int = 64 << 30,
    file_filter: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the stream over the Parquet files in the folder ``source``, oldest
    first, storing purchase days, changes and progress under ``out``. With
    available_now it stops by itself once the files present at the start are read."""
    out = out.rstrip("/")
    reader = spark.readStream.schema(SALE_RECORDS).option("maxBytesPerTrigger", batch_bytes)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", f"{out}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(lambda lines, batch_id: process_batch(lines, batch_id, out, risk_days, churn_days)).start()


def read_alerts(spark: SparkSession, out: str, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """One row per customer and status change up to as_of, as known after the
    latest batch; changes that fall due later are left out."""
    stored = read_table(spark, f"{out.rstrip('/')}/changes", CHANGES_DDL, "parquet")
    latest = stored.groupBy("customer_id").agg(F.max_by("changes", "batch_id").alias("changes"))
    return latest.select("customer_id", F.inline("changes")).where(F.col("changed_on") <= F.lit(as_of))
