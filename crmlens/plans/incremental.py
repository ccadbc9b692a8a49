"""Incremental merge of newly loaded sale lines into a deduplicated line
table keyed by (store_id, sale_id, line_no).

Layout under the store folder:

* ``lines/`` - versions of months, Parquet partitioned by ``run_id`` and
  ``sale_month``;
* ``progress/`` - one row per finished run with its months and the greatest
  ``loaded_at`` merged so far.

A run takes the lines loaded after the last recorded time (optionally up
to a bound) and writes a new version of only the months those lines touch.
Its progress row, written last, makes those versions the valid ones. A run
that stops earlier has changed nothing: readers keep to the versions of
finished runs, and the next run takes the same lines again. Replaced versions
stay in ``lines/`` until the owner of the store removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType, TimestampType

from crmlens.sources.schemas import SALE_RECORDS

LINE_KEY = ["store_id", "sale_id", "line_no"]
LINE_COLUMNS = [f.name for f in SALE_RECORDS.fields]
LINES_SCHEMA = StructType(
    [*SALE_RECORDS.fields, StructField("run_id", StringType()), StructField("sale_month", DateType())]
)
PROGRESS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("merged_until", TimestampType()),
        StructField("months", ArrayType(DateType())),
    ]
)


def _lines_path(store: str) -> str:
    return f"{store.rstrip('/')}/lines"


def _progress_path(store: str) -> str:
    return f"{store.rstrip('/')}/progress"


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no table written yet
        return None


def last_merged(spark: SparkSession, store: str) -> dt.datetime | None:
    """The greatest loaded_at merged so far, or None before the first run."""
    progress = _read_or_none(spark, _progress_path(store), PROGRESS_SCHEMA)
    if progress is None:
        return None
    return progress.agg(F.max("merged_until")).first()[0]


def finished_runs(
    spark: SparkSession, store: str, merged_until: dt.datetime | None = None
) -> list[tuple[str, list[dt.date]]]:
    """Id and months of every finished run, oldest first; with merged_until, only
    those that took no line loaded later. One entry per run is held."""
    progress = _read_or_none(spark, _progress_path(store), PROGRESS_SCHEMA)
    if progress is None:
        return []
    if merged_until is not None:
        progress = progress.where(F.col("merged_until") <= F.lit(merged_until))
    return [(r.run_id, r.months) for r in progress.orderBy("merged_until").collect()]


def _valid_lines(spark: SparkSession, store: str, months: list[dt.date] | None = None) -> DataFrame | None:
    """The lines of each month's latest finished version, or None before the
    first run. The driver holds one version per calendar month; the filter
    names partitions only, so other versions are never opened."""
    progress = _read_or_none(spark, _progress_path(store), PROGRESS_SCHEMA)
    if progress is None:
        return None
    latest = progress.select("run_id", "merged_until", F.explode("months").alias("month"))
    latest = latest.groupBy("month").agg(F.max_by("run_id", "merged_until").alias("run_id"))
    if months is not None:
        latest = latest.where(F.col("month").isin(*months))
    valid = F.lit(False)
    for run_id, of_run in latest.groupBy("run_id").agg(F.collect_list("month")).collect():
        valid |= (F.col("run_id") == run_id) & F.col("sale_month").isin(*of_run)
    return spark.read.schema(LINES_SCHEMA).parquet(_lines_path(store)).where(valid)


def read_lines(spark: SparkSession, store: str) -> DataFrame:
    """The merged line table with the sale_records columns."""
    lines = _valid_lines(spark, store)
    if lines is None:
        return spark.createDataFrame([], SALE_RECORDS)
    return lines.select(*LINE_COLUMNS)


def merge_run(source: DataFrame, store: str, up_to: dt.datetime | None = None) -> dt.datetime | None:
    """One run: upserts the lines loaded after the last merge (and up to
    ``up_to`` when given). Returns the new merged-until time, or None when
    there was nothing to merge. Every line is written once."""
    spark = source.sparkSession
    since = last_merged(spark, store)
    batch = source.select(*LINE_COLUMNS)
    if since is not None:
        batch = batch.filter(F.col("loaded_at") > F.lit(since))
    if up_to is not None:
        batch = batch.filter(F.col("loaded_at") <= F.lit(up_to))
    month = F.trunc("sale_date", "month")
    until, months = batch.agg(F.max("loaded_at"), F.collect_set(month)).first()
    if until is None:
        return None

    merged = batch.dropDuplicates(LINE_KEY)
    existing = _valid_lines(spark, store, months)
    if existing is not None:
        kept = existing.select(*LINE_COLUMNS).join(batch.select(*LINE_KEY), LINE_KEY, "left_anti")
        merged = kept.unionByName(merged)
    run_id = uuid.uuid4().hex
    # Rebalanced by month: rows of a month are clustered into evenly sized
    # files (AQE splits a large month over many tasks) instead of one task
    # per month or one file per month per task.
    (
        merged.withColumns({"run_id": F.lit(run_id), "sale_month": month})
        .hint("rebalance", "sale_month")
        .write.mode("append")
        .partitionBy("run_id", "sale_month")
        .parquet(_lines_path(store))
    )
    record_progress(spark, store, run_id, until, months)
    return until


def record_progress(spark: SparkSession, store: str, run_id: str, until: dt.datetime, months: list[dt.date]) -> None:
    """Commits a run: its versions of the months are valid, and lines loaded
    up to ``until`` are merged. One file, so it is there whole or not at all."""
    done = spark.createDataFrame([(run_id, until, months)], PROGRESS_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(_progress_path(store))


def merge_until_caught_up(source: DataFrame, store: str, up_to: dt.datetime | None = None) -> None:
    """Runs merges until no line loaded after the last merge (and up to
    ``up_to``) is left."""
    while merge_run(source, store, up_to) is not None:
        pass
