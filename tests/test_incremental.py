"""Incremental merge: however the loads are split into runs, and even when a
run stops after writing its lines but before recording its progress, the
line table ends up equal to the distinct rows of the source."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from crmlens.plans import incremental
from crmlens.sources.tables import load_table


def _distinct(df):
    return sorted(tuple(r) for r in df.distinct().collect())


def test_merge_in_slices_equals_distinct_rows(spark, sf0001):
    source = load_table(spark, sf0001, "sale_records")
    store = tempfile.mkdtemp(prefix="crmlens-merge-")
    bounds = source.select(F.percentile_approx("loaded_at", [0.3, 0.7])).first()[0]
    for bound in bounds:
        incremental.merge_run(source, store, up_to=bound)
    incremental.merge_until_caught_up(source, store)
    got = incremental.read_lines(spark, store)
    assert got.count() == source.distinct().count()
    assert _distinct(got) == _distinct(source)
    # Nothing new: another run changes nothing.
    assert incremental.merge_run(source, store) is None


def test_interrupted_run_is_repeated_without_doubling(spark, sf0001, monkeypatch):
    source = load_table(spark, sf0001, "sale_records")
    store = tempfile.mkdtemp(prefix="crmlens-merge-")
    bound = source.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    incremental.merge_run(source, store, up_to=bound)

    # The next run stops after writing its lines, before recording progress.
    def stop(*args):
        raise RuntimeError("made-up stop for the test")

    monkeypatch.setattr(incremental, "record_progress", stop)
    try:
        incremental.merge_run(source, store)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert incremental.last_merged(spark, store) == bound
    incremental.merge_until_caught_up(source, store)
    got = incremental.read_lines(spark, store)
    assert _distinct(got) == _distinct(source)
    assert got.count() == source.distinct().count()


def test_stop_during_the_line_write_loses_nothing(spark, sf0001):
    source = load_table(spark, sf0001, "sale_records")
    store = tempfile.mkdtemp(prefix="crmlens-merge-")
    bound = source.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    incremental.merge_run(source, store, up_to=bound)
    before = _distinct(incremental.read_lines(spark, store))

    # Made up for the test: some tasks fail while the lines are written.
    broken = source.repartition(8).withColumn(
        "product_code", F.when(F.col("line_no") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("product_code"))
    )
    with pytest.raises(Exception, match="stopped"):
        incremental.merge_run(broken, store)
    # And part of a version of a month reached the store.
    source.limit(50).withColumns({"run_id": F.lit("unfinished"), "sale_month": F.trunc("sale_date", "month")}).write.mode(
        "append"
    ).partitionBy("run_id", "sale_month").parquet(f"{store}/lines")

    assert _distinct(incremental.read_lines(spark, store)) == before
    incremental.merge_until_caught_up(source, store)
    got = incremental.read_lines(spark, store)
    assert got.count() == source.distinct().count()
    assert _distinct(got) == _distinct(source)
