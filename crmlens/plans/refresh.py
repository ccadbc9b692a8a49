"""Refresh jobs: rebuild a set of marts from the raw tables, write each, and
report per mart whether it succeeded and how many rows were written.

Each mart is materialised (checkpointed) before its target is overwritten,
so a mart that fails to compute leaves its previous output untouched. Row
counts are read from the written output (Parquet footers or the small CSV).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from crmlens.sources.marts import MART_DATE_COLUMNS, mart_path, mart_schema, read_table, write_table
from crmlens.session import work_dir

Builder = Callable[[], DataFrame]

STATUS_SCHEMA = StructType(
    [StructField("mart", StringType(), False), StructField("status", StringType(), False), StructField("row_count", LongType(), True)]
)

log = logging.getLogger(__name__)


def build_and_write(build: Builder, path: str, fmt: str = "csv", single_file: bool = False) -> int:
    """Computes a mart, checkpoints it, then overwrites path with it."""
    df = build()
    work_dir(df.sparkSession)
    staged = df.checkpoint(eager=True)
    return write_table(staged, path, fmt, single_file=single_file)


def _attempt(build: Builder, path: str, fmt: str) -> tuple[str, int | None]:
    try:
        return "ok", build_and_write(build, path, fmt)
    except Exception:  # a failed mart is reported, not raised
        log.exception("mart at %s failed", path)
        return "failed", None


def refresh(
    spark: SparkSession,
    builders: Sequence[tuple[str, Builder]],
    out: str,
    fmt: str = "csv",
    stop_on_failure: bool = False,
    name_column: str = "mart",
    parallelism: int = 4,
) -> DataFrame:
    """Builds and writes each (name, builder) under out/<name>.

    Independent marts are submitted as concurrent Spark jobs (up to
    ``parallelism`` at a time), so small marts share the cluster instead of
    queueing. With stop_on_failure the marts run in order, the first failure
    ends the run and every later mart is reported 'failed' without being
    written. Returns (name, status, row_count) rows in the given order.
    """
    results: list[tuple[str, str, int | None]] = []
    if stop_on_failure or parallelism <= 1:
        stopped = False
        for name, build in builders:
            if stopped:
                results.append((name, "failed", None))
                continue
            status, rows = _attempt(build, mart_path(out, name), fmt)
            results.append((name, status, rows))
            stopped = stop_on_failure and status == "failed"
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = [(name, pool.submit(_attempt, build, mart_path(out, name), fmt)) for name, build in builders]
            results = [(name, *future.result()) for name, future in futures]
    schema = StructType([StructField(name_column, StringType(), False), *STATUS_SCHEMA.fields[1:]])
    return spark.createDataFrame(results, schema)


AUDIT_SCHEMA = StructType(
    [
        StructField("mart", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("row_count", LongType(), False),
        StructField("latest_date", DateType(), True),
    ]
)


def mart_audit(spark: SparkSession, out: str, names: Sequence[str], fmt: str = "csv") -> DataFrame:
    """Per mart: whether it exists, its row count and its latest date."""
    frames = []
    for name in names:
        date_col = MART_DATE_COLUMNS.get(name)
        try:
            df = read_table(spark, mart_path(out, name), mart_schema(name), fmt, missing_ok=False)
            latest = F.max(date_col) if date_col else F.lit(None).cast("date")
            frames.append(
                df.agg(F.count(F.lit(1)).alias("row_count"), latest.alias("latest_date")).select(
                    F.lit(name).alias("mart"), F.lit(True).alias("present"), "row_count", "latest_date"
                )
            )
        except AnalysisException:
            frames.append(spark.createDataFrame([(name, False, 0, None)], AUDIT_SCHEMA))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def reload_marts(spark: SparkSession, out: str, names: Sequence[str], fmt: str = "csv") -> dict[str, DataFrame]:
    """Stored marts read back with their declared schemas; missing ones empty."""
    return {name: read_table(spark, mart_path(out, name), mart_schema(name), fmt) for name in names}


def reload_report(
    spark: SparkSession, out: str, schemas: dict[str, str], fmt: str = "parquet", name_column: str = "report"
) -> DataFrame:
    """Reads every stored table named in schemas back with its declared types;
    one row each: whether it is there, its rows, and its columns as name:type."""
    rows = []
    for name, ddl in schemas.items():
        schema = StructType.fromDDL(ddl)
        try:
            found = read_table(spark, mart_path(out, name), schema, fmt, missing_ok=False).count()
        except AnalysisException:
            found = None
        columns = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema)
        rows.append((name, found is not None, found or 0, columns))
    return spark.createDataFrame(rows, f"{name_column} string, present boolean, row_count bigint, columns string")
