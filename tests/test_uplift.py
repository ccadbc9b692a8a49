"""Campaign uplift on made-up customers with a known effect."""

from __future__ import annotations

import datetime as dt
import random

from crmlens.operators.uplift import campaign_uplift

START = dt.date(2025, 6, 1)
SALES = "record_type string, customer_id string, sale_date date"
EVENTS = "campaign_id string, customer_id string, event_type string, event_ts timestamp"


def test_planted_effects_are_recovered(spark):
    draw = random.Random(2)
    sales, events = [], []
    for i in range(6_000):
        group = ("works", "idle", None)[i % 3]
        bought = lambda chance, day: draw.random() < chance and sales.append(("V", f"c{i}", START + dt.timedelta(days=day)))
        sales.append(("V", f"c{i}", START - dt.timedelta(days=draw.choice((40, 150, 300)))))
        bought(0.2, -10)
        bought(0.2 + 0.3 * (group == "works"), 10)
        if group:
            events.append((group, f"c{i}", " SENT", dt.datetime(2025, 6, 1 + i % 20 * (i > 10))))
    found = {r.campaign_id: r for r in campaign_uplift(spark.createDataFrame(sales, SALES), spark.createDataFrame(events, EVENTS)).collect()}
    assert found["works"].treated == found["works"].controls == 2_000
    assert abs(found["works"].uplift - 0.3) < 3 * found["works"].std_error < 0.06
    assert abs(found["idle"].uplift) < 3 * found["idle"].std_error


def test_campaigns_without_comparable_customers(spark):
    events = [("device", None, "sent", dt.datetime(2025, 6, 1)), ("new", "x", "sent", dt.datetime(2025, 6, 1)), ("other", "x", "opened", None)]
    sales = spark.createDataFrame([("V", "x", START), ("V", "y", START - dt.timedelta(days=99))], SALES)
    found = sorted(map(tuple, campaign_uplift(sales, spark.createDataFrame(events, EVENTS)).collect()))
    assert found == [(name, 0, 0, None, None, None, None) for name in ("device", "new")]
    assert campaign_uplift(sales, spark.createDataFrame([], EVENTS)).collect() == []
