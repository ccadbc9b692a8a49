"""Small hand-built sale lines that separate the counting variants.

The rows are made up for the test: invented ids, dates and amounts chosen
so that each variant (per-customer against global sale counts, wide against
narrow telesales, anonymous lines, same-day ties and returns) gives a
different answer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from crmlens.operators import acquisition as acq
from crmlens.operators import channels, cohorts, vip
from crmlens.sources.schemas import SALE_RECORDS

D = dt.date
ROWS = [
    # sale_id, customer_id, sale_date, amount, record_type, sale_type
    (1, "A", D(2024, 12, 20), "50.00", "V", "Venda Caixa"),
    (2, "A", D(2025, 1, 10), "100.00", "V", "APP"),
    (3, "B", D(2025, 1, 5), "30.00", "V", "Venda Balcão"),
    (3, "B", D(2025, 1, 5), "20.00", "V", "Venda Balcão"),
    (4, "B", D(2025, 1, 5), "40.00", "V", "SITE"),
    (5, "B", D(2025, 3, 2), "10.00", "V", "Tele Vizinhança"),
    (3, "C", D(2025, 1, 20), "60.00", "V", "Auto Atendimento"),
    (6, "C", D(2025, 1, 20), "15.00", "D", "APP"),
    (7, "C", D(2025, 1, 25), "25.00", "V", "Tele Entrega Central"),
    (8, None, D(2025, 1, 11), "70.00", "V", "Venda Caixa"),
    (9, "D", D(2025, 2, 1), "5.00", "V", None),
    (10, "E", D(2026, 1, 15), "80.00", "V", "APP Tele Entrega"),
]


@pytest.fixture(scope="module")
def sales(spark):
    full = [
        (sid, i + 1, 1, cid, day, rt, st, None, "0000000000000", Decimal(amt), Decimal("0"), None, None)
        for i, (sid, cid, day, amt, rt, st) in enumerate(ROWS)
    ]
    return spark.createDataFrame(full, SALE_RECORDS)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_omni_profiles(sales):
    got = {r.profile: (r.customers, r.sales, r.revenue) for r in channels.omni_profiles(sales).collect()}
    assert got == {
        "Omni (Loja + Digital)": (1, 3, Decimal("100.00")),
        "Somente Loja Física": (1, 2, Decimal("85.00")),
        "Somente Canais Digitais": (2, 2, Decimal("180.00")),
        "Outros": (1, 1, Decimal("5.00")),
    }


def test_store_channel_variants(sales):
    store = "LOJA FÍSICA"
    per_customer = _by(channels.channel_ltv(sales), "channel")[store]
    assert (per_customer.customers, per_customer.sales, per_customer.revenue) == (2, 2, Decimal("110.00"))
    global_ = _by(channels.channel_ltv_global(sales), "channel")[store]
    assert (global_.customers, global_.sales, global_.revenue) == (2, 1, Decimal("110.00"))
    anonymous = _by(channels.channel_ltv_all_sales(sales), "channel")[store]
    assert (anonymous.customers, anonymous.sales, anonymous.revenue) == (2, 2, Decimal("180.00"))


def test_telesales_taxonomies(sales):
    assert _by(channels.channel_totals(sales), "channel")["TELEVENDAS"].revenue == Decimal("10.00")
    assert _by(channels.channel_ltv(sales), "channel")["TELEVENDAS"].revenue == Decimal("25.00")


def test_cohorts(sales):
    got = sorted((r.cohort_month, r.months_since, r.customers) for r in cohorts.cohort_activity(sales).collect())
    assert got == [(D(2025, 1, 1), 0, 2), (D(2025, 1, 1), 2, 1), (D(2025, 2, 1), 0, 1), (D(2026, 1, 1), 0, 1)]


def test_vip_tie_break(sales):
    got = [r.customer_id for r in vip.vip_customers(sales, k=2).collect()]
    assert got == ["A", "B"]


def test_new_customers_ytd(sales):
    got = [(r.month, r.new_customers, r.new_customers_ytd) for r in acq.new_customers_ytd(sales).collect()]
    assert got == [(D(2025, 1, 1), 2, 2), (D(2025, 2, 1), 1, 3), (D(2026, 1, 1), 1, 1)]


def test_new_customers_by_channel_counts_same_day_returns(sales):
    got = {
        (r.month, r.channel): r.new_customers
        for r in acq.new_customers_by_channel(sales).collect()
        if r.month == D(2025, 1, 1)
    }
    assert got == {(D(2025, 1, 1), "APP"): 1, (D(2025, 1, 1), "LOJA FÍSICA"): 2, (D(2025, 1, 1), "SITE"): 1}


def test_acquisition_month_value(sales):
    got = {
        r.channel: (r.new_customers, r.revenue)
        for r in acq.acquisition_month_value(sales).collect()
        if r.month == D(2025, 1, 1)
    }
    assert got == {
        "LOJA FÍSICA": (2, Decimal("110.00")),
        "OUTROS": (1, Decimal("25.00")),
        "SITE": (1, Decimal("40.00")),
    }


def test_empty_input(spark):
    empty = spark.createDataFrame([], SALE_RECORDS)
    assert channels.daily_channel_sales(empty).count() == 0
    assert cohorts.cohort_activity(empty).count() == 0
    row = cohorts.latest_cohort_cac(cohorts.cohort_activity(empty)).collect()
    assert [(r.cohort_month, r.new_customers, r.cac) for r in row] == [(None, 0, 0.0)]


def test_true_sale_key_separates_stores(spark):
    from crmlens.operators.base import TRUE_SALE_KEY

    # Made-up lines: ticket 1 is issued by two stores on the same day.
    rows = [
        (1, 1, 10, "A", D(2025, 2, 1), "V", "Venda Caixa", None, "0000000000000", Decimal("10.00"), Decimal("0"), None, None),
        (1, 1, 20, "B", D(2025, 2, 1), "V", "Venda Caixa", None, "0000000000000", Decimal("5.00"), Decimal("0"), None, None),
    ]
    sales = spark.createDataFrame(rows, SALE_RECORDS)
    assert channels.daily_channel_sales(sales).first().sales == 1
    assert channels.daily_channel_sales(sales, sale_key=TRUE_SALE_KEY).first().sales == 2
    assert _by(channels.channel_ltv_global(sales, sale_key=TRUE_SALE_KEY), "channel")["LOJA FÍSICA"].sales == 2
