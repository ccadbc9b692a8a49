"""The daily sales stream: fed file by file in load order, with a stop and
restart in between and late lines in the second file, its final table
equals the batch daily mart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from crmlens.operators.channels import daily_channel_sales
from crmlens.sources.tables import load_table
from crmlens.streaming import daily_sales


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_with_restart_equals_batch(spark, sf0001):
    source = load_table(spark, sf0001, "sale_records")
    inbox = tempfile.mkdtemp(prefix="crmlens-inbox-")
    out = tempfile.mkdtemp(prefix="crmlens-stream-")
    cut = source.select(F.percentile_approx("loaded_at", 0.6)).first()[0]
    first, second = source.filter(F.col("loaded_at") <= cut), source.filter(F.col("loaded_at") > cut)

    first.coalesce(1).write.mode("append").parquet(inbox)
    query = daily_sales.start(spark, inbox, out)
    query.processAllAvailable()
    query.stop()
    partial = daily_sales.read_daily(spark, out).count()
    assert partial > 0

    # Restart from the checkpoint; the new file also holds late lines for
    # days already emitted.
    second.coalesce(1).write.mode("append").parquet(inbox)
    query = daily_sales.start(spark, inbox, out, available_now=True)
    query.awaitTermination()

    expected = daily_channel_sales(source).select("sale_date", "channel", "sales", "customers", "revenue")
    assert _rows(daily_sales.read_daily(spark, out)) == _rows(expected)


def test_replayed_batch_is_idempotent(spark, sf0001):
    source = load_table(spark, sf0001, "sale_records")
    out = tempfile.mkdtemp(prefix="crmlens-stream-")
    daily_sales.process_batch(source, 0, out, daily_sales.config.DEFAULT_CUTOFF)
    daily_sales.process_batch(source, 0, out, daily_sales.config.DEFAULT_CUTOFF)
    expected = daily_channel_sales(source).select("sale_date", "channel", "sales", "customers", "revenue")
    assert _rows(daily_sales.read_daily(spark, out)) == _rows(expected)


def test_stop_during_a_batch_keeps_the_earlier_days(spark, sf0001, monkeypatch):
    source = load_table(spark, sf0001, "sale_records")
    out = tempfile.mkdtemp(prefix="crmlens-stream-")
    cut = source.select(F.percentile_approx("loaded_at", 0.6)).first()[0]
    daily_sales.process_batch(source.filter(F.col("loaded_at") <= cut), 0, out, daily_sales.config.DEFAULT_CUTOFF)
    before = _rows(daily_sales.read_daily(spark, out))

    # The second batch stores its lines and stops before its days are written.
    late = source.filter(F.col("loaded_at") > cut)
    monkeypatch.setattr(daily_sales.F, "count_distinct", lambda *_: F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception):
        daily_sales.process_batch(late, 1, out, daily_sales.config.DEFAULT_CUTOFF)
    monkeypatch.undo()
    assert _rows(daily_sales.read_daily(spark, out)) == before

    daily_sales.process_batch(late, 1, out, daily_sales.config.DEFAULT_CUTOFF)
    expected = daily_channel_sales(source).select("sale_date", "channel", "sales", "customers", "revenue")
    assert _rows(daily_sales.read_daily(spark, out)) == _rows(expected)
