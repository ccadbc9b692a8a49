"""Sources and sinks: exact CSV round trips, empty typed tables for missing
marts, refresh status reporting, audits and the budget sheet."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from crmlens.plans import refresh
from crmlens.sources.marts import export_csv, read_mart, read_table, write_table


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="crmlens-io-")


def test_csv_round_trip_keeps_text_exact(spark, out_dir):
    # Made-up ids: leading zeros, a leading space and accents must survive.
    # An empty text has no CSV form of its own and reads back as null.
    rows = [("00012345678", "São Paulo ", Decimal("10.50"), dt.date(2025, 1, 2)), (" 9876", None, None, None)]
    df = spark.createDataFrame(rows, "customer_id string, city string, revenue decimal(28,2), d date")
    back = export_csv(df, f"{out_dir}/x")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    files = [f for f in os.listdir(f"{out_dir}/x") if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{out_dir}/x/{files[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == "customer_id,city,revenue,d"


def test_missing_mart_is_empty_and_typed(spark, out_dir):
    df = read_mart(spark, out_dir, "vip_customers")
    assert df.count() == 0
    assert df.schema.simpleString() == "struct<customer_id:string,frequency:bigint,revenue:decimal(28,2),last_purchase:date>"


def test_write_reports_row_count(spark, out_dir):
    df = spark.range(7).selectExpr("id AS a")
    assert write_table(df, f"{out_dir}/t", "parquet") == 7
    assert read_table(spark, f"{out_dir}/t", "a bigint", "parquet").count() == 7


def test_refresh_continues_or_stops(spark, out_dir):
    def good():
        return spark.range(3).selectExpr("CAST(id AS INT) AS months_since")

    def bad():
        raise RuntimeError("made-up failure for the test")

    status = refresh.refresh(spark, [("a", good), ("b", bad), ("c", good)], out_dir)
    assert [tuple(r) for r in status.collect()] == [("a", "ok", 3), ("b", "failed", None), ("c", "ok", 3)]
    status = refresh.refresh(spark, [("a", good), ("b", bad), ("c", good)], f"{out_dir}/stop", stop_on_failure=True)
    assert [tuple(r) for r in status.collect()] == [("a", "ok", 3), ("b", "failed", None), ("c", "failed", None)]
    assert not os.path.exists(f"{out_dir}/stop/c")


def test_failed_mart_keeps_previous_output(spark, out_dir):
    def first():
        return spark.range(2).selectExpr("id AS a")
    refresh.refresh(spark, [("m", first)], out_dir, fmt="parquet")

    def broken():
        return spark.range(5).selectExpr("assert_true(id < 3) AS a")

    status = refresh.refresh(spark, [("m", broken)], out_dir, fmt="parquet")
    assert status.first().status == "failed"
    assert read_table(spark, f"{out_dir}/m", "a bigint", "parquet").count() == 2


def test_refresh_marts_and_audit(spark, sf0001):
    from crmlens.plans import jobs
    from crmlens.plans.marts import MAIN_MARTS

    status = {r.mart: r for r in jobs.refresh_marts(spark, sf0001).collect()}
    assert set(status) == set(MAIN_MARTS) and all(r.status == "ok" for r in status.values())
    assert status["daily_channel_sales"].row_count == jobs.daily_channel_sales(spark, sf0001).count()
    audit = {r.mart: r for r in jobs.mart_audit(spark, sf0001).collect()}
    assert all(r.present for r in audit.values())
    assert audit["vip_customers"].row_count == status["vip_customers"].row_count
    assert audit["daily_channel_sales"].latest_date == jobs.dashboard_domain(spark, sf0001).first().max_date
    reloaded = {r.mart: r for r in jobs.mart_reload(spark, sf0001).collect()}
    out = jobs.output_dir(spark, "marts", sf0001)
    for name in MAIN_MARTS:
        expected = getattr(jobs, name)(spark, sf0001)
        assert reloaded[name].present and reloaded[name].row_count == status[name].row_count
        assert sorted(read_mart(spark, out, name).collect(), key=str) == sorted(expected.collect(), key=str)


def test_base_and_acquisition_refresh(spark, sf0001):
    from crmlens.plans import jobs

    base = {r.mart: r for r in jobs.refresh_base_marts(spark, sf0001).collect()}
    assert all(r.status == "ok" for r in base.values())
    assert base["omni_profiles"].row_count == jobs.omni_profiles(spark, sf0001).count()
    acq = {r.mart: r for r in jobs.refresh_acquisition_marts(spark, sf0001).collect()}
    assert all(r.status == "ok" for r in acq.values())
    assert acq["acquisition_month_value"].row_count == jobs.acquisition_month_value(spark, sf0001).count()


def test_dashboard_refresh(spark, sf0001):
    from crmlens.plans import jobs

    status = {r.report: r for r in jobs.dashboard_refresh(spark, sf0001).collect()}
    assert len(status) == 18 and all(r.status == "ok" for r in status.values())
    assert status["monthly_cac"].row_count == jobs.monthly_cac(spark, sf0001).count()
    assert status["retention_matrix"].row_count == jobs.retention_matrix(spark, sf0001).count()
    out = jobs.output_dir(spark, "dashboard", sf0001)
    for r in jobs.report_reload(spark, sf0001).collect():
        stored = spark.read.parquet(f"{out}/{r.report}")
        assert r.present and r.row_count == status[r.report].row_count
        assert r.columns == ",".join(f"{name}:{kind}" for name, kind in stored.dtypes)


def test_coerce_reads_float_counts_and_dates(spark, out_dir):
    # A made-up mart file as another tool writes it: counts as floats.
    path = f"{out_dir}/new_customers_ytd"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("month,period,new_customers,new_customers_ytd\n2025-01-01,Jan/2025,123485.0,123485.0\nbad,Feb/2025,n/a,2.0\n")
    from crmlens.sources.marts import read_mart

    rows = read_mart(spark, out_dir, "new_customers_ytd", coerce=True).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 1, 1), "Jan/2025", 123485, 123485), (None, "Feb/2025", None, 2)]


def test_vip_export_file_order(spark, sf0001):
    import glob

    from crmlens.plans import jobs

    jobs.vip_export(spark, sf0001)
    out = jobs.output_dir(spark, "vip_export", sf0001).removeprefix("file:")
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "customer_id,frequency,revenue,last_purchase,avg_ticket,last_purchase_label"
    keys = [(-Decimal(line.split(",")[2]), line.split(",")[0]) for line in lines[1:]]
    assert keys == sorted(keys)
