"""Churn alerts from the stream of sale lines: slices, late lines, a replayed
batch and a restart lead to the changes that all lines give at once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from crmlens.operators.base import customer_facts
from crmlens.operators.segments import churn_status
from crmlens.sources.tables import load_table
from crmlens.streaming import churn_alerts

FIRST = dt.date(2025, 1, 1)


def _changes(spark, *days):
    rows = [("c", FIRST + dt.timedelta(days=d)) for d in days]
    found = churn_alerts.status_changes(spark.createDataFrame(rows, "customer_id string, sale_date date"), 10, 20)
    changes = found.select(F.inline("changes")).orderBy("changed_on").collect()
    return [((c.changed_on - FIRST).days, c.status, c.previous_status, (c.last_purchase - FIRST).days) for c in changes]


def test_changes_of_one_customer(spark):
    assert _changes(spark, 0, 10, 10, 21, 42) == [
        (0, "active", None, 0),
        (20, "at_risk", "active", 10),
        (21, "active", "at_risk", 21),
        (31, "at_risk", "active", 21),
        (41, "churned", "at_risk", 21),
        (42, "active", "churned", 42),
        (52, "at_risk", "active", 42),
        (62, "churned", "at_risk", 42),
    ]
    with pytest.raises(ValueError):
        churn_alerts.status_changes(None, 20, 20)


def test_restart_late_lines_and_replay_equal_the_batch_result(spark, sf0001):
    sales = load_table(spark, sf0001, "sale_records")
    inbox, out = tempfile.mkdtemp(prefix="crmlens-inbox-"), tempfile.mkdtemp(prefix="crmlens-alerts-")
    late = F.crc32(F.col("sale_id").cast("string")) % 3 == 0  # lines of all times arrive in the second file
    for part in (sales.where(~late), sales.where(late)):
        part.coalesce(1).write.mode("append").parquet(inbox)
        churn_alerts.start(spark, inbox, out, available_now=True).awaitTermination()
    churn_alerts.process_batch(sales.where(late), 1, out, 90, 180)

    found = churn_alerts.read_alerts(spark, out)
    days = sales.where("record_type = 'V' and customer_id is not null").select("customer_id", "sale_date")
    at_once = churn_alerts.status_changes(days).select("customer_id", F.inline("changes")).where(F.col("changed_on") <= "2026-05-20")
    assert found.exceptAll(at_once).count() == 0 and at_once.exceptAll(found).count() == 0

    latest = found.groupBy("customer_id").agg(F.max_by("status", "changed_on").alias("status"))
    expected = churn_status(customer_facts(sales)).select("customer_id", "status")
    assert latest.exceptAll(expected).count() == 0 and latest.count() == expected.count()
