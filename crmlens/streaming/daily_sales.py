"""Near-real-time daily sales per channel from a stream of sale lines.

Exact distinct counts cannot be kept incrementally by a streaming
aggregation, and late lines (days to months after their sale) must still
count. So each micro-batch:

1. appends its valid lines, projected to the five columns the daily table
   needs, to a line store partitioned by (sale_month, batch_id) and sorted
   by day inside each file; rewriting the batch's own partitions makes a
   replayed batch idempotent;
2. recomputes the days the batch touched from that store (partition
   pruning reads only the touched months, row-group statistics only the
   touched days) and adds them to the daily table as the batch's own
   partition. Of each day and channel, readers take the latest batch's row.

No batch changes what another one wrote, so a stop at any point loses
nothing: the batch is replayed and replaces its own partitions.

The stream's checkpoint records which files each batch read, so a stopped
stream resumes where it left off with nothing counted twice or lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmlens import config
from crmlens.functions.channels import channel
from crmlens.operators.base import window_sales
from crmlens.sources.schemas import SALE_RECORDS

DAILY_DDL = "sale_date date, channel string, sales bigint, customers bigint, revenue decimal(28,2), batch_id bigint"
LINES_DDL = (
    "channel string, sale_id bigint, customer_id string, amount decimal(18,2), sale_date date, sale_month date, batch_id bigint"
)


def _paths(out: str) -> tuple[str, str, str]:
    out = out.rstrip("/")
    return f"{out}/lines", f"{out}/daily", f"{out}/_checkpoint"


def process_batch(lines: DataFrame, batch_id: int, out: str, cutoff: dt.date) -> None:
    """Stores one micro-batch's valid lines and refreshes the days it touched."""
    spark = lines.sparkSession
    lines_path, daily_path, _ = _paths(out)
    valid = (
        window_sales(lines, cutoff)
        .select(
            channel("sale_type", "wide").alias("channel"),
            "sale_id",
            "customer_id",
            "amount",
            "sale_date",
            F.trunc("sale_date", "month").alias("sale_month"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        .persist()
    )
    days = [r[0] for r in valid.select("sale_date").distinct().collect()]  # bounded by the calendar
    if days:
        months = sorted({d.replace(day=1) for d in days})
        (
            valid.hint("rebalance", "sale_month")
            .sortWithinPartitions("sale_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_month", "batch_id")
            .parquet(lines_path)
        )
        stored = (
            spark.read.schema(LINES_DDL)
            .parquet(lines_path)
            .filter(F.col("sale_month").isin(*months) & F.col("sale_date").isin(*days))
        )
        fresh = stored.groupBy("sale_date", "channel").agg(
            F.count_distinct("sale_id").alias("sales"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").cast("decimal(28,2)").alias("revenue"),
        )
        (
            fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(daily_path)
        )
    valid.unpersist()


def start(
    spark: SparkSession,
    source: str,
    out: str,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    batch_bytes: int = 64 << 30,
    file_filter: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the stream over the Parquet files in the folder ``source``
    (oldest first; only names matching ``file_filter`` when given), writing
    under ``out``. With available_now the query processes every file present
    at start, in batches of about batch_bytes, and then stops by itself (a
    scheduled catch-up run); otherwise it keeps running."""
    _, _, checkpoint = _paths(out)
    reader = spark.readStream.schema(SALE_RECORDS).option("maxBytesPerTrigger", batch_bytes)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out, cutoff)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    """The running daily table: one row per day and wide channel."""
    _, daily_path, _ = _paths(out)
    try:
        versions = spark.read.schema(DAILY_DDL).parquet(daily_path)
    except AnalysisException:  # nothing stored yet
        versions = spark.createDataFrame([], DAILY_DDL)
    latest = F.max(F.struct("batch_id", "sales", "customers", "revenue")).alias("latest")
    return (
        versions.groupBy("sale_date", "channel")
        .agg(latest)
        .select("sale_date", "channel", "latest.sales", "latest.customers", "latest.revenue")
    )
