"""Stored marts: writing, reading back with declared schemas, and exports.

Marts are written as headed UTF-8 CSV (the format the dashboards read) or
Parquet. CSV keeps customer ids as quoted-free text with their leading
zeros, dates as yyyy-MM-dd and money with two decimals; reading back always
uses the declared schema, never inference, which would strip leading zeros.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructField, StructType

_CHANNEL_VALUE = "channel string, customers bigint, sales bigint, revenue decimal(28,2), ltv decimal(18,2), frequency decimal(18,2), avg_ticket decimal(18,2)"

# Declared schemas of the stored marts and report tables, by name.
MART_SCHEMAS = {
    "daily_channel_sales": "sale_date date, year int, month int, day int, channel string, sales bigint, customers bigint, revenue decimal(28,2)",
    "omni_profiles": "profile string, customers bigint, sales bigint, revenue decimal(28,2)",
    "omni_profiles_monthly": "month date, profile string, customers bigint, sales bigint, revenue decimal(28,2)",
    "channel_totals": "channel string, customers bigint, sales bigint, revenue decimal(28,2)",
    "channel_ltv": _CHANNEL_VALUE,
    "channel_ltv_global": _CHANNEL_VALUE,
    "channel_ltv_monthly": "month date, channel string, customers bigint, sales bigint, revenue_per_customer decimal(18,2), frequency decimal(18,2), avg_ticket decimal(18,2)",
    "channel_ltv_monthly_detail": "month date, period string, channel string, customers bigint, sales bigint, revenue decimal(28,2), revenue_per_customer decimal(18,2), frequency decimal(18,2), avg_ticket decimal(18,2)",
    "cohort_activity": "cohort_month date, activity_month date, months_since int, customers bigint",
    "demographics": "sex string, age int, state string, customers bigint",
    "demographics_monthly": "activity_month date, sex string, age int, state string, customers bigint",
    "vip_customers": "customer_id string, frequency bigint, revenue decimal(28,2), last_purchase date",
    "new_customers_ytd": "month date, period string, new_customers bigint, new_customers_ytd bigint",
    "new_customers_by_channel": "month date, channel string, new_customers bigint",
    "acquisition_month_value": "month date, period string, channel string, new_customers bigint, revenue decimal(28,2), revenue_per_customer decimal(18,2), frequency decimal(18,2)",
    "vip_list": "customer_id string, frequency bigint, revenue decimal(28,2), last_purchase date, avg_ticket decimal(18,2), last_purchase_label string",
    "budget": "month date, media_cost decimal(18,2)",
}

# Declared schemas of the stored dashboard reports, by name.
REPORT_SCHEMAS = {
    "executive_kpis_yoy": "revenue decimal(28,2), revenue_prior decimal(28,2), revenue_change_pct double, sales bigint, sales_prior bigint, customers bigint, customers_prior bigint, customers_change_pct double, avg_ticket double, avg_ticket_prior double, avg_ticket_change_pct double, frequency double, frequency_prior double, frequency_change_pct double",
    "daily_revenue_by_channel": "sale_date date, channel string, revenue decimal(28,2)",
    "monthly_revenue": "year int, month int, revenue decimal(28,2)",
    "new_vs_returning": "activity_month date, customer_type string, customers bigint",
    "latest_cohort_cac": "cohort_month date, new_customers bigint, cac double",
    "omni_summary": "profile string, customers bigint, sales bigint, revenue decimal(28,2), ltv double, revenue_share double",
    "sex_distribution": "sex string, customers bigint, share double",
    "age_distribution": "age int, customers bigint",
    "retention_matrix": "cohort_month date, cohort string, months_since int, customers bigint, cohort_size bigint, retention_pct double, label string",
    "vip_list": MART_SCHEMAS["vip_list"],
    "budget_overrides_apply": "month date, label string, media_cost decimal(18,2), edited boolean",
    "monthly_cac": "month date, period string, new_customers bigint, new_customers_ytd bigint, media_cost decimal(18,2), cac double",
    "acquisition_kpis": "month date, new_customers bigint, new_customers_prior bigint, change_pct double, media_cost decimal(18,2), cac double, new_customers_ytd bigint",
    "months_missing_budget": "month date, period string",
    "cac_table": "month date, period string, new_customers string, new_customers_ytd string, cac string",
    "channel_summary": f"{_CHANNEL_VALUE}, revenue_share_pct double",
    "channel_metric_trend": "month date, period string, channel string, metric string, metric_value decimal(18,2)",
    "acquisition_mix": "month date, period string, channel string, new_customers bigint",
}

# Main date column of each mart, used by audits.
MART_DATE_COLUMNS = {
    "daily_channel_sales": "sale_date",
    "omni_profiles_monthly": "month",
    "channel_ltv_monthly": "month",
    "channel_ltv_monthly_detail": "month",
    "new_customers_ytd": "month",
    "new_customers_by_channel": "month",
    "acquisition_month_value": "month",
    "cohort_activity": "activity_month",
    "demographics_monthly": "activity_month",
    "vip_customers": "last_purchase",
}


def _csv_options(io):
    # Values are kept exactly: Spark's CSV default trims surrounding spaces,
    # which would silently change mis-keyed ids such as ' 12345678901'.
    return (
        io.option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def mart_schema(name: str) -> StructType:
    return StructType.fromDDL(MART_SCHEMAS[name])


def mart_path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def write_table(
    df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False, order_by=None, partition_by: tuple[str, ...] = ()
) -> int:
    """Replaces the table at path and returns the number of rows written,
    counted from the written files (Parquet answers from its footers).

    The new version is written to a folder beside path and takes its place
    only once it is complete, so a write that fails or is stopped leaves the
    previous version as it was. That version stays beside path, under a name
    that ends in ``.replaced-`` and an id, until its owner removes it.

    single_file writes one file: the rows are gathered with a shuffle, so the
    work before it keeps its parallelism, and the writing task sorts them by
    order_by when given. partition_by names columns that become subfolders.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError("fmt must be 'csv' or 'parquet'")
    out = df
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    version = uuid.uuid4().hex
    path = path.rstrip("/")
    complete = f"{path}.new-{version}"
    if fmt == "csv":
        _csv_options(out.write.partitionBy(*partition_by)).csv(complete)
    else:
        out.write.partitionBy(*partition_by).parquet(complete)
    _take_place(df.sparkSession, complete, path, f"{path}.replaced-{version}")
    return read_table(df.sparkSession, path, df.schema, fmt, missing_ok=False).count()


def _take_place(spark: SparkSession, new: str, path: str, aside: str) -> None:
    """Renames the folder at path, if there is one, to aside and new to path."""
    target, source, kept = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (path, new, aside))
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    held = files.exists(target)
    if held and not files.rename(target, kept):
        raise OSError(f"cannot set {path} aside")
    if not files.rename(source, target):
        if held:
            files.rename(kept, target)
        raise OSError(f"cannot put the new version in place at {path}")


def read_table(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "csv", missing_ok: bool = True
) -> DataFrame:
    """Reads a stored table with a declared schema; a missing path gives an
    empty table of that schema (or raises when not missing_ok). Other errors
    are raised."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        if fmt == "csv":
            return _csv_options(spark.read.schema(schema)).option("mode", "FAILFAST").csv(path)
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if missing_ok and ("PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)):
            return spark.createDataFrame([], schema)
        raise


def read_mart(spark: SparkSession, out: str, name: str, fmt: str = "csv", coerce: bool = False) -> DataFrame:
    """A stored mart read back with its declared schema (empty when missing).

    With coerce, a CSV written by other tools is read as text first and
    each column converted to its declared type (see coerce_mart).
    """
    if not coerce or fmt != "csv":
        return read_table(spark, mart_path(out, name), mart_schema(name), fmt)
    schema = mart_schema(name)
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    return coerce_mart(read_table(spark, mart_path(out, name), as_text, "csv"), name)


def coerce_mart(df: DataFrame, name: str) -> DataFrame:
    """Converts the text columns of a mart to its declared types: dates from
    yyyy-MM-dd, counts written as decimals ('123485.0') through decimal to
    long, money to decimal; unparsable values become null."""
    cols = []
    for field in mart_schema(name).fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DateType):
            c = F.try_to_date(c, "yyyy-MM-dd")
        elif isinstance(field.dataType, IntegralType):
            c = c.try_cast("decimal(38,6)").cast(field.dataType)
        elif not isinstance(field.dataType, StringType):
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, order_by=None) -> DataFrame:
    """Writes a result as one headed UTF-8 CSV file, rows in order_by order
    when given, and returns the rows as written, read back with the frame's
    own schema."""
    write_table(df, path, "csv", single_file=True, order_by=order_by)
    return read_table(df.sparkSession, path, df.schema, "csv")
