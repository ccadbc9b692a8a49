"""Channel journeys: ends and ties on hand-made purchases, and effects against a case solved by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from crmlens.operators.journeys import channel_steps, removal_effects

LINES = "customer_id string, record_type string, sale_type string, amount int, sale_date date"
AS_OF = dt.date(2026, 5, 20)


def _steps(spark, purchases, **options):
    rows = [(who, "V", sale_type, amount, AS_OF - dt.timedelta(days=ago)) for who, ago, sale_type, amount in purchases]
    found = channel_steps(spark.createDataFrame(rows, LINES), AS_OF, churn_days=10, loyal_days=3, **options)
    return {(r.from_state, r.to_state): (r.steps, r.chance) for r in found.collect()}


def test_journeys_end_loyal_lost_or_stay_open(spark):
    found = _steps(
        spark,
        [
            ("loyal", 30, "APP", 1), ("loyal", 20, "SITE", 1), ("loyal", 19, "APP", 1), ("loyal", 1, "SITE", 1),
            ("lost", 10, "APP", 2), ("lost", 10, "SITE", 2),  # a tie goes to the first name
            ("back", 30, "SITE", 1), ("back", 19, "APP", 1),  # lost before coming back
            ("open", 9, "SITE", 1),
        ],
    )
    assert found == {
        ("start", "APP"): (2, 2 / 3),
        ("start", "SITE"): (1, 1 / 3),
        ("APP", "SITE"): (1, 1 / 3),
        ("APP", "loyal"): (1, 1 / 3),
        ("APP", "lost"): (1, 1 / 3),
        ("SITE", "APP"): (1, 1 / 2),
        ("SITE", "lost"): (1, 1 / 2),
    }


def test_effects_of_three_channels_solved_by_hand(spark):
    steps = spark.createDataFrame(
        [
            ("start", "A", 4, 0.5), ("start", "B", 4, 0.5),
            ("A", "C", 4, 0.5), ("A", "lost", 4, 0.5),
            ("B", "A", 2, 0.5), ("B", "loyal", 2, 0.5),
            ("C", "loyal", 4, 1.0),
        ],
        "from_state string, to_state string, steps bigint, chance double",
    )
    # C always wins; A = C / 2 = 0.5; B = A / 2 + 0.5 = 0.75; start = (A + B) / 2 = 0.625.
    expected = {"A": (6, 0.25), "B": (4, 0.25), "C": (4, 0.25)}
    for row in removal_effects(steps).collect():
        visits, without = expected.pop(row.channel)
        assert (row.visits, row.success) == (visits, pytest.approx(0.625))
        assert row.success_without == pytest.approx(without)
        assert row.removal_effect == pytest.approx(1 - without / 0.625)
    assert not expected


def test_nobody_loyal_and_no_journeys(spark):
    steps = spark.createDataFrame([("start", "A", 1, 1.0), ("A", "lost", 1, 1.0)], "from_state string, to_state string, steps bigint, chance double")
    assert [tuple(r) for r in removal_effects(steps).collect()] == [("A", 1, 0.0, 0.0, None)]
    assert removal_effects(steps.limit(0)).count() == 0
