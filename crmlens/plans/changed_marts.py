"""The main marts, kept up to date from newly loaded sale lines.

Each run reduces the lines loaded since the last one to sale totals and adds
them to the store. A late line can change two things: the month it belongs to
and the history of its customer. So a run recomputes

* the monthly marts of the months that the new lines fall into, from the sale
  totals of those months alone, and
* the stored figures of the customers that the new lines name, from the sale
  totals of those customers; the marts about whole customer histories are sums
  over all customers' figures.

Layout under the store folder:

* ``sales/`` - sale totals, Parquet partitioned by ``run_id`` and ``sale_month``;
* ``months/<mart>/`` - monthly marts, partitioned by ``run_id`` and ``mart_month``;
* ``customers/<figures>/run_id=<run>`` and ``marts/<mart>/run_id=<run>`` - whole
  tables, one version per run;
* ``progress/`` - one row per finished run (see ``incremental``).

The progress row is written last and makes a run's versions the valid ones. A
run that stops earlier has changed nothing, and the next one takes the same
lines again. Earlier versions stay until the owner of the store removes them;
until then the marts can also be read as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.dates import month_start
from crmlens.operators import acquisition, base, channels, cohorts, customers, vip
from crmlens.plans import incremental
from crmlens.plans.marts import MAIN_MARTS
from crmlens.session import materialize
from crmlens.sources.marts import mart_schema

# Column that tells the month of a row, per monthly mart.
MONTH_COLUMNS = {
    "daily_channel_sales": "sale_date",
    "omni_profiles_monthly": "month",
    "demographics_monthly": "activity_month",
    "channel_ltv_monthly": "month",
}

# Columns that tell the rows of each mart apart.
MART_KEYS = {
    "daily_channel_sales": ("sale_date", "channel"),
    "omni_profiles_monthly": ("month", "profile"),
    "channel_ltv": ("channel",),
    "cohort_activity": ("cohort_month", "activity_month"),
    "demographics_monthly": ("activity_month", "sex", "age", "state"),
    "vip_customers": ("customer_id",),
    "new_customers_ytd": ("month",),
    "channel_ltv_monthly": ("month", "channel"),
    "new_customers_by_channel": ("month", "channel"),
}

CUSTOMER_FIGURES: dict[str, Callable[[DataFrame, dt.date], DataFrame]] = {
    "history": lambda sales, cutoff: base.customer_month_history(sales),
    "values": lambda sales, cutoff: base.per_customer(base.window_sales(sales, cutoff)),
    "channels": lambda sales, cutoff: channels.customer_channels(sales, cutoff, "narrow"),
    "entries": lambda sales, cutoff: acquisition.entry_channels(sales, cutoff),
}


def _monthly_marts(sales: DataFrame, register: DataFrame, cutoff: dt.date, as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "daily_channel_sales": channels.daily_channel_sales(sales, cutoff),
        "omni_profiles_monthly": channels.omni_profiles_monthly(sales, cutoff),
        "demographics_monthly": customers.demographics_monthly(sales, register, cutoff, as_of),
        "channel_ltv_monthly": channels.channel_ltv_monthly(sales, cutoff),
    }


def _history_marts(figures: dict[str, DataFrame], cutoff: dt.date) -> dict[str, DataFrame]:
    return {
        "channel_ltv": channels.with_values(channels.sum_customer_channels(figures["channels"])),
        "cohort_activity": cohorts.cohort_activity(None, cutoff, history=figures["history"]),
        "vip_customers": vip.top_customers(figures["values"]),
        "new_customers_ytd": acquisition.new_customers_ytd(None, cutoff, firsts=figures["history"]),
        "new_customers_by_channel": acquisition.count_entries(figures["entries"]),
    }


def read_mart(spark: SparkSession, store: str, name: str, loaded_until: dt.datetime | None = None) -> DataFrame:
    """A stored mart with its declared columns, empty before the first run.

    loaded_until gives it as it was after the last run that took no line loaded
    later than that.
    """
    schema = mart_schema(name)
    runs = incremental.finished_runs(spark, store, loaded_until)
    if not runs:
        return spark.createDataFrame([], schema)
    if name in MONTH_COLUMNS:
        latest = {month: run_id for run_id, months in runs for month in months}
        valid = F.concat_ws(" ", "run_id", "mart_month").isin(*[f"{run_id} {month}" for month, run_id in latest.items()])
        stored = spark.read.schema(f"{_ddl(name)}, run_id string, mart_month date").parquet(f"{store}/months/{name}").where(valid)
    else:
        stored = spark.read.schema(schema).parquet(f"{store}/marts/{name}/run_id={runs[-1][0]}")
    return stored.select(*schema.names)


def _ddl(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in mart_schema(name))


def update_marts(
    sales: DataFrame,
    register: DataFrame,
    store: str,
    up_to: dt.datetime | None = None,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> dt.datetime | None:
    """Takes the sale lines loaded after the last run (and up to ``up_to`` when
    given) and updates the marts that they change. Returns the load time reached,
    or None, with nothing written, if there are no new lines.

    A store belongs to one cutoff and as_of. Changes of the customer register
    reach ``demographics_monthly`` as its months are recomputed.
    """
    spark = sales.sparkSession
    store = store.rstrip("/")
    runs = incremental.finished_runs(spark, store)
    new = sales
    if runs:
        new = new.filter(F.col("loaded_at") > F.lit(incremental.last_merged(spark, store)))
    if up_to is not None:
        new = new.filter(F.col("loaded_at") <= F.lit(up_to))
    until, months = new.agg(F.max("loaded_at"), F.collect_set(month_start("sale_date"))).first()
    if until is None:
        return None
    run_id = uuid.uuid4().hex

    totals = base.sale_totals(new).withColumns({"run_id": F.lit(run_id), "sale_month": month_start("sale_date")})
    totals.hint("rebalance", "sale_month").write.mode("append").partitionBy("run_id", "sale_month").parquet(f"{store}/sales")
    known = spark.read.schema(totals.schema).parquet(f"{store}/sales")
    known = known.where(F.col("run_id").isin(run_id, *[r for r, _ in runs]))

    # The driver holds one value per calendar month; the filter names partitions.
    of_months = known.where(F.col("sale_month").isin(*months))

    def write_months(name: str, mart: DataFrame) -> None:
        versioned = mart.withColumns({"run_id": F.lit(run_id), "mart_month": month_start(MONTH_COLUMNS[name])})
        versioned.write.mode("append").partitionBy("run_id", "mart_month").parquet(f"{store}/months/{name}")

    _at_once(write_months, _monthly_marts(of_months, register, cutoff, as_of))

    touched = known.where(F.col("run_id") == run_id).select("customer_id").distinct()
    of_customers = materialize(known.join(touched, "customer_id", "left_semi")) if runs else known
    figures = {}

    def write_figures(name: str, build: Callable[[DataFrame, dt.date], DataFrame]) -> None:
        rows, path = build(of_customers, cutoff), f"{store}/customers/{name}"
        if runs:
            before = spark.read.schema(rows.schema).parquet(f"{path}/run_id={runs[-1][0]}")
            rows = before.join(touched, "customer_id", "left_anti").unionByName(rows)
        rows.write.parquet(f"{path}/run_id={run_id}")
        figures[name] = spark.read.schema(rows.schema).parquet(f"{path}/run_id={run_id}")

    _at_once(write_figures, CUSTOMER_FIGURES)
    _at_once(lambda name, mart: mart.write.parquet(f"{store}/marts/{name}/run_id={run_id}"), _history_marts(figures, cutoff))

    incremental.record_progress(spark, store, run_id, until, months)
    return until


def _at_once(write: Callable[[str, Any], None], tables: dict[str, Any]) -> None:
    """Writes independent tables as concurrent jobs, so that small ones don't queue."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables, tables.values()))


def compare_marts(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: how many keys are only in ``after`` (inserted), in both with a
    difference elsewhere (updated) or only in ``before`` (deleted), and the rows
    of ``after``. Null keys match null ones."""
    others = F.struct(F.lit(0).alias("_"), *[c for c in after.columns if c not in keys])
    sides = before.select(*keys, others.alias("old"), F.lit(None).alias("new")).unionByName(
        after.select(*keys, F.lit(None).alias("old"), others.alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    return (
        sides.groupBy(*keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .agg(
            F.count_if(old.isNull()).alias("inserted"),
            F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("updated"),
            F.count_if(new.isNull()).alias("deleted"),
            F.count_if(new.isNotNull()).alias("row_count"),
        )
    )


def changes_since(spark: SparkSession, store: str, loaded_until: dt.datetime) -> DataFrame:
    """Per mart what has changed since the lines loaded until then (see compare_marts)."""
    found = None
    for name in MAIN_MARTS:
        counts = compare_marts(read_mart(spark, store, name, loaded_until), read_mart(spark, store, name), MART_KEYS[name])
        row = counts.select(F.lit(name).alias("mart"), "*")
        found = row if found is None else found.unionByName(row)
    return found
