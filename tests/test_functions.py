"""Column functions: rounding, labels, channel mapping, text clean-up and
taxpayer-id check digits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from crmlens.functions import channel, en_month_label, en_short_month_label, pt_month_label, r2
from crmlens.functions.taxpayer import is_valid_taxpayer_id
from crmlens.functions.text import clean_city, clean_email, clean_phone, mask_name
from crmlens.sources.budget import parse_amount, parse_month


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_r2_rounds_half_away_from_zero(spark):
    got = _one(
        spark,
        r2("a", "b"),
        [(Decimal("201.00"), 200), (Decimal("-201.00"), 200), (Decimal("1.00"), 3), (Decimal("5.00"), 0)],
        "a decimal(28,2), b bigint",
    )
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), None]
    got = _one(spark, r2("a", "b", integral_numerator=True), [(201, 200), (1, 8)], "a bigint, b bigint")
    assert got == [Decimal("1.01"), Decimal("0.13")]


def test_month_labels(spark):
    data = [(dt.date(2025, 10, 1),), (dt.date(2026, 2, 1),), (None,)]
    assert _one(spark, pt_month_label("d"), data, "d date") == ["Out/25", "Fev/26", None]
    assert _one(spark, en_month_label("d"), data, "d date") == ["Oct/2025", "Feb/2026", None]
    assert _one(spark, en_short_month_label("d"), data, "d date") == ["Oct/25", "Feb/26", None]


def test_channels_match_exactly(spark):
    data = [("APP",), ("APP ",), ("Venda Balcao",), ("Tele Vizinhança",), ("Tele Entrega Central",), (None,)]
    assert _one(spark, channel("t", "wide"), data, "t string") == ["APP", "OUTROS", "OUTROS", "TELEVENDAS", "OUTROS", "OUTROS"]
    assert _one(spark, channel("t", "narrow"), data, "t string") == ["APP", "OUTROS", "OUTROS", "OUTROS", "TELEVENDAS", "OUTROS"]


def test_taxpayer_ids(spark):
    # Made-up ids built with the public check-digit rules, plus broken ones.
    data = [("52998224725",), ("52998224724",), ("11111111111",), ("11222333000181",), ("11222333000180",), (" 52998224725",), (None,)]
    assert _one(spark, is_valid_taxpayer_id(F.col("i")), data, "i string") == [True, False, False, True, False, False, False]


def test_text_cleaning(spark):
    # Made-up register values: a city, an e-mail, a phone and a name.
    data = [("  São   Paulo ", " Ana@Mail.com ", "+55 (11) 98765-4321", "  Ana  Maria de Souza ")]
    schema = "c string, e string, p string, n string"
    df = spark.createDataFrame(data, schema)
    row = df.select(clean_city(F.col("c")), clean_email(F.col("e")), clean_phone(F.col("p")), mask_name(F.col("n"))).first()
    assert tuple(row) == ("SAO PAULO", "ana@mail.com", "11987654321", "Ana M. d. S.")
    bad = spark.createDataFrame([("", "a@b@c", "0000000000", "Ana")], schema)
    row = bad.select(clean_city(F.col("c")), clean_email(F.col("e")), clean_phone(F.col("p")), mask_name(F.col("n"))).first()
    assert tuple(row) == (None, None, None, "Ana")


def test_budget_parsing(spark):
    # Made-up sheet cells, including deliberately malformed ones.
    data = [("640664.69", "2025-10-01"), ("659.836", " 2025-12-01"), ("n/d", "Total"), ("", "2025-02-30"), ("1.234.567", "2025-1-01")]
    df = spark.createDataFrame(data, "a string, m string")
    got = [tuple(r) for r in df.select(parse_amount("a"), parse_month("m")).collect()]
    assert got == [
        (Decimal("640664.69"), dt.date(2025, 10, 1)),
        (Decimal("659.84"), None),
        (None, None),
        (None, None),
        (None, None),
    ]
