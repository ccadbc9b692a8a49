"""Laws the results must obey whatever the data: cohort and acquisition
invariants, approximation bounds, monotone orderings, and independence from
how the input is partitioned."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crmlens.operators import acquisition as acq
from crmlens.operators import channels, cohorts, segments
from crmlens.operators.base import per_customer, window_sales
from crmlens.plans import jobs
from crmlens.sources.tables import load_table


def test_cohort_laws(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    c = cohorts.cohort_activity(sales)
    base = {r.cohort_month: r.customers for r in c.filter("months_since = 0").collect()}
    new = {r.month: r.new_customers for r in acq.new_customers_ytd(sales).collect()}
    assert base == new
    for r in c.collect():
        assert 0 <= r.months_since and r.customers <= base[r.cohort_month]
    ytd = acq.new_customers_ytd(sales).collect()
    for prev, cur in zip(ytd, ytd[1:]):
        if cur.month.year == prev.month.year:
            assert cur.new_customers_ytd == prev.new_customers_ytd + cur.new_customers
        else:
            assert cur.new_customers_ytd == cur.new_customers


def test_acquisition_channels_cover_new_customers(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    by_channel = {}
    for r in acq.new_customers_by_channel(sales).collect():
        by_channel[r.month] = by_channel.get(r.month, 0) + r.new_customers
    for r in acq.new_customers_ytd(sales).collect():
        assert by_channel[r.month] >= r.new_customers


def test_revenue_adds_up(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    total = window_sales(sales).agg(F.sum("amount")).first()[0]
    assert channels.omni_profiles(sales).agg(F.sum("revenue")).first()[0] == total
    assert channels.channel_totals(sales).agg(F.sum("revenue")).first()[0] == total
    assert channels.daily_channel_sales(sales).agg(F.sum("revenue")).first()[0] == total


def test_vip_revenue_never_increases(spark, sf001):
    rows = jobs.vip_customers(spark, sf001).collect()
    assert all(a.revenue >= b.revenue for a, b in zip(rows, rows[1:]))


def test_approx_daily_reach_bounds(spark, sf001):
    exact = {(r.sale_date, r.channel): r.customers for r in jobs.daily_channel_sales(spark, sf001).collect()}
    approx = {(r.sale_date, r.channel): r for r in jobs.approx_daily_reach(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        est = approx[key].customers_approx
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_revenue_quantiles_within_rank_tolerance(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    revenues = sorted(r.revenue for r in per_customer(window_sales(sales)).collect())
    n = len(revenues)
    for r in segments.customer_revenue_quantiles(sales).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(revenues) if v == r.revenue]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    sales = load_table(spark, sf0001, "sale_records")
    shuffled = sales.repartition(13, "store_id")
    from crmlens.operators import base

    builds = (
        channels.channel_ltv,
        channels.daily_channel_sales,
        channels.omni_profiles_monthly,
        cohorts.cohort_activity,
        cohorts.lifecycle_flows,
        cohorts.purchase_intervals,
        acq.new_customers_by_channel,
        base.customer_facts,
        segments.rfm_segments,
        segments.abc_curve,
        segments.dominant_channel,
    )
    for build in builds:
        assert sorted(build(sales).collect()) == sorted(build(shuffled).collect()), build.__name__


def test_rfm_scores_are_in_range_and_ties_equal(spark, sf001):
    rows = jobs.rfm_segments(spark, sf001).collect()
    by_frequency = {}
    for r in rows:
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5
        by_frequency.setdefault(r.frequency, set()).add(r.f_score)
    assert all(len(s) == 1 for s in by_frequency.values())


def test_funnel_never_grows(spark, sf001):
    rows = sorted(jobs.journey_funnel(spark, sf001).collect(), key=lambda r: r.stage_order)
    assert all(a.customers >= b.customers for a, b in zip(rows, rows[1:]))


def test_ranks_and_boundaries_match_brute_force(spark):
    import random
    from decimal import Decimal

    from crmlens.operators import ranking

    # Made-up customer values with many ties, negatives and one huge tie group;
    # all ids share a long beginning.
    rng = random.Random(7)
    values = [Decimal(rng.choice([0, 5, 5, 5, -3, 12]) * 100 + rng.randint(0, 3)) / 100 for _ in range(300)]
    values += [Decimal("1.00")] * 150
    rows = [(f"customer-{i:04d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "customer_id string, v decimal(28,2)").withColumn("w", -F.col("v"))

    shares = [0.0, 0.2, 0.5, 0.8, 0.95, 1.0]
    found = ranking.share_boundaries(df, {"v": shares, "w": shares})
    for name, of_column in (("v", values), ("w", [-v for v in values])):
        for share, boundary in zip(shares, found[name]):
            reached = [v for v in of_column if sum(w < v for w in of_column) / len(of_column) >= share]
            assert boundary == min(reached, default=None)

    running, expected = Decimal(0), {}
    for position, (cid, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        running += v
        expected[cid] = (position, running)
    ranked = ranking.with_descending_positions(df, "v", "customer_id")
    assert {r.customer_id: (r.position, r.running) for r in ranked.collect()} == expected


def test_a_shared_value_is_ranked_by_several_tasks(spark):
    from crmlens.operators import ranking

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would fit into one
    try:
        rows = spark.range(4000).select(F.format_string("customer-%06d", "id").alias("customer_id"), F.lit(1).alias("v"))
        parts = ranking._in_ranges(rows, F.col("v").desc(), F.col("customer_id").asc()).groupBy("_part").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 4 and max(r["count"] for r in parts) < 2000


def test_monthly_reach_from_merged_sketches(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    from crmlens.functions.channels import channel
    from crmlens.functions.dates import month_start

    exact = {
        (r.month, r.channel): r.n
        for r in window_sales(sales)
        .groupBy(month_start("sale_date").alias("month"), channel("sale_type").alias("channel"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {(r.month, r.channel): r.customers_approx for r in jobs.approx_monthly_reach(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        est = approx[key]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_geo_levels_add_up(spark, sf001):
    from crmlens.operators import customers

    sales = load_table(spark, sf001, "sale_records")
    register = load_table(spark, sf001, "customer_records")
    ufs = load_table(spark, sf001, "uf_regions")
    by_state = customers.geo_ranking(sales, register, ufs, level="state", k=1000)
    by_region = customers.geo_ranking(sales, register, ufs, level="region", k=1000)
    by_city = customers.geo_ranking(sales, register, ufs, level="city", k=100000)
    def total(df):
        return df.agg(F.sum("revenue"), F.sum("customers")).first()

    assert tuple(total(by_state)) == tuple(total(by_region))
    assert total(by_city)[0] <= total(by_state)[0]
    assert all(r.location.count("/") == 1 for r in by_city.collect())
    positions = [r.position for r in by_state.orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))
