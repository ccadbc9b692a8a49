"""Master ids, cross-sell offers, drill-down and contact permissions on small
tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from crmlens.operators.drilldown import kpi_drilldown
from crmlens.operators.identity import customer_identity
from crmlens.operators.offers import product_offers
from crmlens.sources.schemas import CAMPAIGN_EVENTS, CUSTOMER_RECORDS, SALE_RECORDS
from crmlens.sources.tables import load_table
from crmlens.streaming import permissions


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_master_id_follows_a_chain_of_contacts(spark):
    # Made-up registrations: each shares one contact with the next.
    chain = [
        {"record_id": 40 - i, "customer_id": f"c{i}", "email": f"p{i // 2}@x.example", "phone": f"5199999{(i + 1) // 2:04d}"}
        for i in range(30)
    ]
    alone = [{"record_id": 90}, {"record_id": 91, "email": " "}, {"record_id": 92, "phone": "0000000000"}]
    found = {r.record_id: r for r in customer_identity(_table(spark, CUSTOMER_RECORDS, chain + alone)).collect()}
    assert len(found) == 33
    assert {found[r["record_id"]][2:] for r in chain} == {(11, 30, 30)}
    assert [found[k][2:] for k in (90, 91, 92)] == [(90, 1, 0), (91, 1, 0), (92, 1, 0)]
    assert customer_identity(_table(spark, CUSTOMER_RECORDS, [])).count() == 0


def test_offers_equal_brute_force(spark, sf0001):
    sales, register = load_table(spark, sf0001, "sale_records"), load_table(spark, sf0001, "customer_records")
    # Few products, so that confidences tie often and baskets hold most of them.
    sales = sales.withColumn("product_code", (F.hash("product_code") % 12).cast("string"))
    got = product_offers(sales, register, offers=2, min_buyers=3).collect()
    w = sales.where("record_type = 'V' AND customer_id IS NOT NULL AND sale_date >= '2025-01-01'")
    baskets = {r[0]: set(r[1]) for r in w.groupBy("customer_id").agg(F.collect_set("product_code")).collect()}
    buyers = {p: {c for c, b in baskets.items() if p in b} for p in set().union(*baskets.values())}
    latest = {}
    for r in register.where("customer_id IS NOT NULL").collect():
        entry = ((r.signup_date, r.updated_at, r.record_id), r.is_anonymized, r.consent_marketing)
        latest[r.customer_id] = max(latest.get(r.customer_id, entry), entry)
    expected = set()
    for customer, basket in baskets.items():
        if latest.get(customer, (0, None, None))[1:] != (False, True):
            continue
        options = []
        for other in buyers.keys() - basket:
            best = min(
                ((-len(buyers[a] & buyers[other]) / len(buyers[a]), a) for a in basket if len(buyers[a]) >= 3), default=(0, "")
            )
            if best[0] < 0:
                options.append((best[0], other, best[1]))
        expected |= {(customer, i, o, -s, a) for i, (s, o, a) in enumerate(sorted(options)[:2], 1)}
    assert expected
    assert {tuple(r) for r in got} == expected


def test_drilldown_filters_and_levels(spark, sf0001):
    sales, register, stores, states = (
        load_table(spark, sf0001, t) for t in ("sale_records", "customer_records", "stores", "uf_regions")
    )
    found = kpi_drilldown(
        sales, register, stores, states, dims=("store_state", "value_band"), filters={"channel": ["APP", "SITE"], "sex": ["F"]}
    ).collect()
    totals = [sum(r.revenue for r in found if r.level == level) for level in (0, 1, 2)]
    assert totals[0] == totals[1] == totals[2] > 0
    assert all(r.value_1 is None and r.value_2 is None for r in found if r.level == 0)
    with pytest.raises(ValueError):
        kpi_drilldown(sales, register, stores, states, dims=("colour",))


def test_permissions_after_a_stop_late_and_repeated_events(spark):
    inbox, out = (tempfile.mkdtemp(prefix=f"crmlens-{name}-") for name in ("events", "permissions"))
    day = lambda n: dt.datetime(2026, 1, n)

    def event(customer, channel, when, kind="unsubscribed"):
        return {"customer_id": customer, "channel": channel, "event_type": kind, "event_ts": day(when)}

    def arrive(*events):
        _table(spark, CAMPAIGN_EVENTS, events).coalesce(1).write.mode("append").parquet(inbox)
        permissions.start(spark, inbox, out, available_now=True).awaitTermination()

    known = {"is_anonymized": False, "consent_marketing": True, "email": "a@b.example"}
    register = _table(
        spark,
        CUSTOMER_RECORDS,
        [
            {"customer_id": "1", "record_id": 1, **known},
            {"customer_id": "2", "record_id": 2, **known, "is_anonymized": None},
            {"customer_id": "3", "record_id": 3, **known, "consent_marketing": None},
        ],
    )
    arrive(event("1", " EMAIL ", 9), event("1", "push", 5, "opened"), event(None, "push", 5))
    permissions.process_batch(_table(spark, CAMPAIGN_EVENTS, [event("1", "email", 9)]), 0, out)  # the batch runs again
    arrive(event("1", "email", 4, "Unsubscribed"), event("1", "email", 9), event("2", "sms", 3))
    found = {(r[0], r[1]): r[2:] for r in permissions.contact_permissions(register, permissions.read_opt_outs(spark, out)).collect()}
    assert len(found) == 12
    assert found["1", "email"] == ("unsubscribed", day(4))
    assert found["1", "sms"] == ("no_contact", None)
    assert found["1", "push"] == ("allowed", None)
    assert found["2", "sms"] == ("anonymized", day(3))
    assert found["3", "email"] == ("no_consent", None)
