"""Marts updated from new lines equal the ones rebuilt from all lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crmlens.plans import changed_marts, incremental
from crmlens.plans.marts import MAIN_MARTS, main_marts
from crmlens.sources.marts import mart_schema
from crmlens.sources.tables import load_table
from tables import data_root


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_marts_equal_rebuilt_ones(spark, monkeypatch, folder):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    sales, register = load_table(spark, tables, "sale_records"), load_table(spark, tables, "customer_records")
    store = tempfile.mkdtemp(prefix="crmlens-marts-")
    first, second = sales.select(F.percentile_approx("loaded_at", [0.6, 0.95])).first()[0]
    changed_marts.update_marts(sales, register, store, up_to=first)
    before = {name: _rows(changed_marts.read_mart(spark, store, name)) for name in MAIN_MARTS}

    # A run that stops before it records its progress changes nothing.
    def stop(*args):
        raise RuntimeError("made-up stop for the test")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "record_progress", stop)
        with pytest.raises(RuntimeError):
            changed_marts.update_marts(sales, register, store, up_to=second)
    assert {name: _rows(changed_marts.read_mart(spark, store, name)) for name in MAIN_MARTS} == before

    changed_marts.update_marts(sales, register, store, up_to=second)
    changed_marts.update_marts(sales, register, store)
    assert changed_marts.update_marts(sales, register, store) is None
    for name, build in main_marts(sales, register):
        found = changed_marts.read_mart(spark, store, name)
        assert found.schema.simpleString() == mart_schema(name).simpleString()
        assert _rows(found) == _rows(build()), name
        assert _rows(changed_marts.read_mart(spark, store, name, first)) == before[name]


def test_only_touched_months_are_recomputed(spark, sf0001):
    sales, register = load_table(spark, sf0001, "sale_records"), load_table(spark, sf0001, "customer_records")
    store = tempfile.mkdtemp(prefix="crmlens-marts-")
    early, late = "2026-01-01", "2026-03-05"
    month = F.col("sale_date").between("2026-02-01", "2026-02-28")
    lines = sales.withColumn("loaded_at", F.when(month, F.lit(late)).otherwise(F.lit(early)).cast("timestamp"))
    changed_marts.update_marts(lines.where(f"loaded_at = '{early}'"), register, store)
    changed_marts.update_marts(lines, register, store)
    (first, _), (second, months) = incremental.finished_runs(spark, store)
    assert [str(m) for m in months] == ["2026-02-01"]
    for name in changed_marts.MONTH_COLUMNS:
        assert os.listdir(f"{store}/months/{name}/run_id={second}")
        written = [f for f in os.listdir(f"{store}/months/{name}/run_id={second}") if f.startswith("mart_month=")]
        assert written == ["mart_month=2026-02-01"]
        assert "mart_month=2026-02-01" not in os.listdir(f"{store}/months/{name}/run_id={first}")


def test_compared_marts_match_null_keys(spark):
    ddl = "k int, j string, v int"
    before = spark.createDataFrame([(1, None, 1), (None, None, 2), (3, "c", None), (4, "d", 4)], ddl)
    after = spark.createDataFrame([(1, None, 1), (None, None, 9), (3, "c", 3), (5, "e", 5), (6, "e", None)], ddl)
    assert tuple(changed_marts.compare_marts(before, after, ("k", "j")).first()) == (2, 2, 1, 5)
    assert tuple(changed_marts.compare_marts(before.limit(0), after.limit(0), ("k",)).first()) == (0, 0, 0, 0)
