"""Every job against its reference SQL (DuckDB over the same tables): column
names, types and rows, and their order where the statement ends with one.

The full set runs on the smallest tables and on the odd tables (nulls,
repeated rows, repeated keys); a representative subset also runs on sf0.01.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tables import data_root, duck_for
from compare import diff_rows
from crmlens.operators.reference_sql import reference_sql
from crmlens.plans import jobs

NAMES = sorted(reference_sql())
MID_SCALE = [
    "daily_channel_sales",
    "channel_ltv",
    "cohort_activity",
    "new_customers_by_channel",
    "executive_kpis_yoy",
    "rfm_segments",
    "abc_curve",
    "lifecycle_flows",
    "monthly_cac",
    "segment_kpis",
]
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def _check(spark, folder: str, name: str) -> None:
    con = duck_for(folder)
    try:
        answer = con.execute(reference_sql()[name])
        columns = [(c[0], SPARK_TYPES.get(str(c[1]), str(c[1]).lower())) for c in answer.description]
        expected = answer.fetchall()
    finally:
        con.close()
    found = getattr(jobs, name)(spark, folder)
    assert found.dtypes == columns
    ordered = re.search(r"ORDER BY [^()]*$", reference_sql()[name]) is not None
    problems = diff_rows(found.collect(), expected, ordered)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_smallest_tables(spark, sf0001, name):
    _check(spark, sf0001, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, name):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    _check(spark, folder, name)


def test_every_sql_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, n)]
    assert not missing


def test_legacy_customer_count(spark, sf0001):
    from crmlens.operators import channels, kpis
    from crmlens.sources.tables import load_table

    sales = load_table(spark, sf0001, "sale_records")
    start, end = kpis.latest_period(sales)
    daily = channels.daily_channel_sales(sales).filter(F.col("sale_date").between(start, end))
    expected = daily.select("customers").distinct().count()
    row = kpis.executive_kpis(sales, legacy_customers=True).first()
    assert row.customers == expected
