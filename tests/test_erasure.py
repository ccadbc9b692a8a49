"""Erased people leave every table, in any spelling of their id. All people here are made up for the test."""

from __future__ import annotations

from crmlens.operators.erasure import erase, erased_people, erased_rows

REGISTER = "customer_id string, full_name string, birth_date date, email string, phone string, is_anonymized boolean, city string"


def test_erased_in_every_spelling_and_registration(spark):
    people = spark.createDataFrame(
        [
            ("123.456-78", "Ana", None, "a@x", "1", True, "Rio"),
            ("12345678", "Ana B", None, "b@x", "2", False, "Rio"),
            ("--", "Caio", None, "c@x", "3", True, "Natal"),
            (None, "Davi", None, "d@x", "4", True, "Natal"),
            (None, "Eva", None, "e@x", "5", None, "Belem"),
            ("99", "Flor", None, "f@x", "6", None, "Belem"),
        ],
        REGISTER,
    )
    erased = erased_people(people)
    assert [r[0] for r in erased.collect()] == ["12345678"]
    after = erase(people, erased)
    assert after.columns == people.columns
    assert sorted((r.full_name or "", r.customer_id or "", r.email or "", r.city) for r in after.collect()) == [
        ("", "", "", "Natal"), ("", "", "", "Natal"), ("", "", "", "Rio"), ("", "", "", "Rio"),
        ("Eva", "", "e@x", "Belem"), ("Flor", "99", "f@x", "Belem"),
    ]
    assert erased_rows(people, after) == 4

    sales = spark.createDataFrame([(" 12345678", 5), ("12345678", 5), (None, 7), ("--", 1), ("99", 2)], "customer_id string, amount int")
    left = erase(sales, erased)
    assert erased_rows(sales, left) == 2
    assert sorted((r.customer_id or "", r.amount) for r in left.collect()) == [("", 5), ("", 5), ("", 7), ("--", 1), ("99", 2)]
