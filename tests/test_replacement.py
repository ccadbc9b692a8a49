"""Stored tables survive a failed write, and features do not look ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmlens.operators.models import churn_features
from crmlens.sources import load_table
from crmlens.sources.marts import read_table, write_table


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_failed_write_keeps_the_previous_version(spark, tmp_path, fmt):
    path = f"{tmp_path}/mart"
    rows = spark.range(100).withColumn("name", F.lit("a"))
    assert write_table(rows, path, fmt) == 100
    broken = rows.repartition(4).withColumn("name", F.when(F.col("id") == 77, F.raise_error(F.lit("stopped"))).otherwise("b"))
    with pytest.raises(Exception, match="stopped"):
        write_table(broken, path, fmt)
    assert read_table(spark, path, rows.schema, fmt).where("name = 'a'").count() == 100
    assert write_table(rows.limit(7), path, fmt) == 7 == read_table(spark, path, rows.schema, fmt).count()


def test_later_registrations_do_not_change_features(spark, sf0001):
    sales, register = load_table(spark, sf0001, "sale_records"), load_table(spark, sf0001, "customer_records")
    snapshot = dt.date(2025, 6, 1)
    before = churn_features(sales, register, snapshot)
    later = register.withColumns({"signup_date": F.lit(dt.date(2025, 6, 2)), "consent_marketing": ~F.col("consent_marketing")})
    assert before.exceptAll(churn_features(sales, register.unionByName(later), snapshot)).count() == 0
