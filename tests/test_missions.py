"""Sets of products bought together, against every subset of every ticket."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import pytest

from crmlens.operators.missions import purchase_missions

LINES = "store_id bigint, sale_id bigint, product_code string, customer_id string, record_type string, sale_date date"
DAY = dt.date(2026, 1, 5)


def _lines(spark, tickets, copies=1):
    rows = [(1 + n % 2, n // 2, item, "1", "V", DAY) for n, items in enumerate(tickets) for item in items] * copies
    return spark.createDataFrame(rows, LINES)


def test_equals_counting_every_subset(spark):
    tickets = [{c for i, c in enumerate("ABCDEF") if n % (i + 2) == 0} | {"Z"} for n in range(60)] + [{None}, {None, "A"}]
    counts = Counter(s for t in tickets for k in range(1, 7) for s in combinations(sorted(t - {None}), k))
    expected = {
        ",".join(s): (len(s), n, n / 62, n / 62 / math.prod(counts[(i,)] / 62 for i in s))
        for s, n in counts.items()
        if len(s) > 1 and n >= 0.1 * 62 and n >= 5
    }
    for copies in (1, 2):  # repeated lines change nothing
        found = {r.products: tuple(r)[1:] for r in purchase_missions(_lines(spark, tickets, copies), min_share=0.1, min_tickets=5).collect()}
        assert found.keys() == expected.keys() and any(v[0] > 2 for v in found.values())
        for products, figures in found.items():
            assert figures == pytest.approx(expected[products])


def test_few_or_no_tickets_give_no_sets(spark):
    assert purchase_missions(_lines(spark, [{"A", "B"}] * 9)).count() == 0
    assert purchase_missions(_lines(spark, [{"A", "B"}] * 10)).count() == 1
    assert purchase_missions(_lines(spark, [{"A", "B"}]).limit(0)).count() == 0
