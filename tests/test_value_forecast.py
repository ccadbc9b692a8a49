"""The purchase-and-dropout model and the forecast of customer value."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmlens.operators.value_forecast import DropoutModel, customer_value_forecast, fit_dropout_model
from crmlens.sources.tables import load_table

MODEL = DropoutModel(1.2, 2.0, 0.8, 4.0, 12)


def test_chances_of_all_histories_add_up_to_one():
    periods = 5
    sequences = np.array(list(product([0, 1], repeat=periods)))
    latest = np.where(sequences.any(1), periods - sequences[:, ::-1].argmax(1), 0)
    chances = MODEL.likelihood(sequences.sum(1), latest, np.full(len(sequences), periods))
    assert chances.sum() == pytest.approx(1)


def _simulate(rng, customers, periods):
    """Made-up purchases: whether each customer buys in each period."""
    buys = rng.random((customers, periods)) < rng.beta(MODEL.a, MODEL.b, (customers, 1))
    leaves = rng.random((customers, periods)) < rng.beta(MODEL.c, MODEL.d, (customers, 1))
    return buys & ~np.logical_or.accumulate(leaves, axis=1)


def test_fit_foretells_simulated_purchases():
    buys = _simulate(np.random.default_rng(5), 40_000, 18)
    past, future = buys[:, :12], buys[:, 12:].sum(1)
    latest = np.where(past.any(1), 12 - past[:, ::-1].argmax(1), 0)
    histories, which, counts = np.unique(np.stack([past.sum(1), latest]), axis=1, return_inverse=True, return_counts=True)
    bought, latest, periods = *histories, np.full(histories.shape[1], 12)
    model = fit_dropout_model(bought, latest, periods, counts, 6)
    expected = model.expected_periods(bought, latest, periods, 6)
    assert (expected * counts).sum() == pytest.approx(future.sum(), rel=0.03)
    actual = np.bincount(which.ravel(), future) / counts
    often = counts > 500
    assert np.abs(expected - actual)[often].max() < 0.25


def test_forecast_beats_last_years_revenue_and_ignores_the_future(spark):
    import os

    from tables import data_root

    sales = load_table(spark, os.path.join(data_root(), "sf0.1"), "sale_records")
    as_of, end = dt.date(2025, 11, 21), dt.date(2026, 5, 20)
    forecast = customer_value_forecast(sales, as_of).cache()
    later = sales.where((F.col("record_type") == "V") & F.col("sale_date").between(as_of + dt.timedelta(days=1), end))
    actual = later.groupBy("customer_id").agg(F.sum("amount").cast("double").alias("actual"))
    naive = F.col("last_year_revenue").cast("double") * 180 / 365
    row = (
        forecast.join(actual, "customer_id", "left")
        .fillna(0, ["actual"])
        .agg(
            F.avg(F.abs(F.col("expected_revenue") - F.col("actual"))).alias("error"),
            F.avg(F.abs(naive - F.col("actual"))).alias("naive_error"),
            (F.sum("expected_revenue") / F.sum("actual")).alias("total"),
            F.min(F.least("expected_revenue", "expected_purchases")).alias("least"),
        )
        .first()
    )
    assert row.error < row.naive_error and 0.7 < row.total < 1.3 and row.least >= 0

    known = customer_value_forecast(sales.where(F.col("sale_date") <= F.lit(as_of)), as_of)
    both = forecast.join(known.withColumnRenamed("expected_revenue", "known"), "customer_id")
    assert both.where(F.abs(F.col("known") - F.col("expected_revenue")) > 1e-6 * (1 + F.col("known"))).count() == 0
    assert both.count() == forecast.count()


def test_no_customers(spark):
    lines = spark.createDataFrame([], "customer_id string, record_type string, amount decimal(18,2), sale_date date")
    assert customer_value_forecast(lines).count() == 0
