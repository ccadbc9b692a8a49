"""Report texts, stored reports and customer profiles."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from crmlens.operators import quality_gate
from crmlens.operators.quality_gate import checked_lines, counted_lines
from crmlens.operators.reports import channel_report, executive_cards
from crmlens.plans import jobs
from crmlens.sources.tables import load_table


def test_channel_texts(spark):
    # Made-up figures; the last row has no customers.
    rows = [
        ("LOJA FÍSICA", 3, 9, Decimal("1234.50"), Decimal("1234.56"), Decimal("1013.25"), Decimal("0.50"), 93.1),
        ("APP", 0, 0, Decimal("0.00"), None, None, None, None),
    ]
    columns = "channel string, customers long, sales long, revenue decimal(28,2), ltv decimal(18,2), frequency decimal(18,2), avg_ticket decimal(18,2), revenue_share_pct double"
    texts = [tuple(r) for r in channel_report(spark.createDataFrame(rows, columns)).collect()]
    assert texts == [
        ("LOJA FÍSICA", 3, 9, "R$ 1,234", "R$ 1,234.56", "R$ 0.50", "1013.25x", "93.1%"),
        ("APP", 0, 0, "R$ 0", None, None, None, None),
    ]


def test_cards_show_the_direction_of_change(spark):
    measures = {"revenue": (Decimal("1235.50"), -3.24), "customers": (1200, 0.0), "avg_ticket": (7.125, 12.0), "frequency": (1234.5, -0.01)}
    row = spark.range(1).select(
        *[F.lit(v).alias(m) for m, (v, _) in measures.items()],
        *[F.lit(c).alias(f"{m}_change_pct") for m, (_, c) in measures.items()],
    )
    assert [tuple(r) for r in executive_cards(row).collect()] == [
        (1, "Receita Total", "R$ 1,236", "negative", "▼ 3.2% vs. ano ant."),
        (2, "Clientes Ativos", "1,200", "positive", "▲ 0.0% vs. ano ant."),
        (3, "Ticket Medio", "R$ 7.12", "positive", "▲ 12.0% vs. ano ant."),
        (4, "Frequencia", "1,234.50x", "negative", "▼ 0.0% vs. ano ant."),
    ]


def test_profiles_agree_with_their_parts(spark, sf001):
    profiles = jobs.customer_360(spark, sf001)
    register = load_table(spark, sf001, "customer_records").where("customer_id IS NOT NULL").select("customer_id")
    facts = jobs.customer_facts(spark, sf001)
    people = register.union(facts.select("customer_id")).distinct()
    assert profiles.count() == people.count() == profiles.select("customer_id").distinct().count()
    assert profiles.agg(F.sum("revenue")).first()[0] == facts.agg(F.sum("revenue")).first()[0]
    assert profiles.where("registered").count() == register.distinct().count()
    segments = profiles.where("segment IS NOT NULL").select("customer_id", "segment")
    assert segments.exceptAll(jobs.rfm_segments(spark, sf001).select("customer_id", "segment")).isEmpty()


def test_quarantine_keeps_every_copy(spark, sf0001):
    sales, stores = load_table(spark, sf0001, "sale_records"), load_table(spark, sf0001, "stores")
    line = sales.limit(1).withColumns({"store_id": F.lit(-1), "customer_id": F.lit(None).cast("string"), "record_type": F.lit("V")})
    rows = checked_lines(line.crossJoin(spark.range(500)).drop("id"), stores).select("copies", "reasons").collect()
    assert sorted(map(tuple, rows)) == [(1, ["unknown_store"]), (499, ["unknown_store", "repeated_line"])]


def test_counting_copies_holds_a_bounded_number_of_lines_per_task(spark, sf0001, monkeypatch):
    monkeypatch.setattr(quality_gate, "TASK_LINES", 500)
    # Made-up lines: 20,000 different ones, every tenth of them twice, and one that is there 3,000 times.
    line = load_table(spark, sf0001, "sale_records").limit(1).drop("sale_id")
    ids = spark.range(20_000).union(spark.range(0, 20_000, 10)).union(spark.range(3_000).select(F.lit(-1).cast("long")))
    sales = ids.withColumnRenamed("id", "sale_id").crossJoin(line)
    counted = counted_lines(sales).select("sale_id", "n", F.spark_partition_id().alias("task")).collect()
    assert {r.sale_id: r.n for r in counted} == {-1: 3_000} | {i: 1 if i % 10 else 2 for i in range(20_000)}
    assert len(counted) == 20_001
    assert max(Counter(r.task for r in counted).values()) < 1_000


def test_no_lines_pass_the_gate_as_none(spark, sf0001):
    sales, stores = load_table(spark, sf0001, "sale_records"), load_table(spark, sf0001, "stores")
    assert checked_lines(sales.limit(0), stores).isEmpty()
