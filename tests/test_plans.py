"""Physical plans: filters reach the Parquet scan, only needed columns are
read, and no plan uses Python UDFs or Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from crmlens.plans import jobs

PLANNED = [
    "daily_channel_sales",
    "channel_ltv",
    "cohort_activity",
    "new_customers_by_channel",
    "acquisition_month_value",
    "demographics_monthly",
    "vip_customers",
    "segment_kpis",
    "executive_kpis_yoy",
    "lifecycle_flows",
    "purchase_intervals",
    "campaign_engagement",
    "dominant_channel",
    "geo_ranking",
]


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_window_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.daily_channel_sales(spark, sf0001))
    assert "GreaterThanOrEqual(sale_date,2025-01-01)" in plan
    assert "EqualTo(record_type,V)" in plan
    assert "IsNotNull(customer_id)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.channel_ltv(spark, sf0001))
    for unused in ("product_code", "loaded_at", "cost_amount", "discount"):
        assert unused not in plan


def test_per_customer_work_is_pre_aggregated(spark, sf0001):
    # The first shuffle of a per-customer job is keyed by customer and sale
    # id, so one heavy customer id is spread over many tasks.
    plan = _plan(jobs.vip_customers(spark, sf0001))
    assert "hashpartitioning(customer_id" in plan and "sale_id" in plan
