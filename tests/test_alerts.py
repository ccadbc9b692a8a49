"""Revenue alerts on made-up daily sales with planted drops."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from crmlens.operators.alerts import revenue_alerts

START = dt.date(2024, 11, 1)
SALES = "record_type string, customer_id string, sale_date date, sale_type string, store_id long, amount decimal(18,2)"


def test_planted_drops_are_found(spark):
    draw = random.Random(12)
    days = [START + dt.timedelta(days=i) for i in range(400)]
    drops = set(draw.sample(days[70:], 8))
    rows = []
    for day in days:
        for store in (1, 2):
            usual = 1_000 + 400 * (day.weekday() == 5) + draw.gauss(0, 40)
            if store == 1 and day in drops:
                usual *= 0.4
            rows.append(("V", "c", day, "APP", store, Decimal(f"{usual:.2f}")))
    rows.append(("V", None, days[-1], "SITE", 3, Decimal(1)))
    found = revenue_alerts(spark.createDataFrame(rows, SALES), as_of=days[-1], threshold=4).collect()
    store = {r.sale_date for r in found if (r.dimension, r.value) == ("store", "1")}
    checked = (days[-1] - dt.date(2025, 1, 1)).days + 1
    assert drops - {d for d in drops if d < dt.date(2025, 1, 1)} <= store
    assert len([r for r in found if r.sale_date not in drops]) < 0.06 * 3 * checked  # false alarms
    assert {r.value for r in found} <= {"1", "2", "APP"}
    assert revenue_alerts(spark.createDataFrame([], SALES)).collect() == []
