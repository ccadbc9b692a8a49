"""What campaigns added: customers who got a message against similar ones who
got none at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.text import strip_space
from crmlens.operators.cohorts import customer_days
from crmlens.operators.segments import churn_label
from crmlens.session import materialize


def _bought(first: Column, last: Column) -> Column:
    """1 if the customer has a purchase day between the two, both included."""
    return F.exists("days", lambda d: d.between(first, last)).cast("int")


def _changes(customers: DataFrame, length: int, risk_days: int, churn_days: int) -> DataFrame:
    """Adds, for a period that begins at ``start``, the customer's churn status
    before the base period (``segment``) and the ``change`` from that to the
    period: 1 for a buyer in the period alone, -1 for one in the base alone."""
    start = F.col("start")
    before = F.date_sub(start, length + 1)
    last = F.array_max(F.filter("days", lambda d: d <= before))
    change = _bought(start, F.date_add(start, length - 1)) - _bought(F.date_sub(start, length), F.date_sub(start, 1))
    return (
        customers.withColumn("segment", churn_label(F.datediff(before, last), risk_days, churn_days))
        .where(last.isNotNull())
        .withColumn("change", change)
    )


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Customers per key, the sum of their changes and of the squares."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("change").alias("total"), F.sum(F.abs("change")).alias("squares")
    )


def campaign_uplift(
    sales: DataFrame,
    events: DataFrame,
    length: int = 30,
    risk_days: int = config.DEFAULT_RISK_DAYS,
    churn_days: int = config.DEFAULT_CHURN_DAYS,
) -> DataFrame:
    """Per campaign how much more often its customers bought than expected.

    A campaign's period is the ``length`` days from its first message; the base
    is as many days before. Customers who got a message of the campaign in the
    period (treated) are compared, within each churn status, with those who got
    none of any campaign (controls), by how their buying changed from the base
    to the period. ``std_error`` allows for both groups' spread. A campaign
    without comparable customers has 0 of them and null figures.

    Every customer is one row with their purchase days. Sums over all customers
    are taken per start day, which needs no shuffle of customers; messaged ones
    are then taken off, and only those meet their messages in a join.
    """
    sent = (
        events.where(F.lower(strip_space(F.col("event_type"))) == "sent")
        .select("campaign_id", "customer_id", F.to_date("event_ts").alias("day"))
        .distinct()
    )
    campaigns = materialize(sent.groupBy("campaign_id").agg(F.min("day").alias("start")))
    customers = materialize(customer_days(sales))
    # one day per campaign at most, a handful a month
    starts = F.array(*[F.lit(r.start) for r in campaigns.select("start").distinct().collect()]).cast("array<date>")

    every = customers.withColumn("start", F.explode(starts))
    everyone = _summed(_changes(every, length, risk_days, churn_days), "start", "segment")

    messages = sent.where(F.col("customer_id").isNotNull())
    in_period = lambda start: F.col("day").between(start, F.date_add(start, length - 1))
    messaged = messages.select("customer_id", F.explode(F.filter(starts, in_period)).alias("start")).distinct().join(customers, "customer_id")
    contacted = _summed(_changes(messaged, length, risk_days, churn_days), "start", "segment")
    others = everyone.join(contacted.toDF("start", "segment", "n1", "total1", "squares1"), ["start", "segment"], "left")
    taken = lambda c: F.col(c) - F.coalesce(f"{c}1", F.lit(0))
    controls = others.select("start", "segment", taken("n").alias("u_n"), taken("total").alias("u_total"), taken("squares").alias("u_squares"))

    reached = messages.join(campaigns, "campaign_id").where(in_period(F.col("start"))).select("campaign_id", "start", "customer_id")
    treated = _summed(
        _changes(reached.distinct().join(customers, "customer_id"), length, risk_days, churn_days), "campaign_id", "start", "segment"
    )
    pairs = treated.join(controls.where("u_n > 0"), ["start", "segment"])
    mean, u_mean = F.col("total") / F.col("n"), F.col("u_total") / F.col("u_n")
    spread = (F.col("squares") / F.col("n") - mean * mean) / F.col("n")
    u_spread = (F.col("u_squares") / F.col("u_n") - u_mean * u_mean) / F.col("u_n")
    n = F.sum("n")
    found = pairs.groupBy("campaign_id").agg(
        n.alias("treated"),
        F.sum("u_n").alias("controls"),
        (F.sum("total") / n).alias("treated_change"),
        (F.sum(F.col("n") * u_mean) / n).alias("expected_change"),
        (F.sqrt(F.sum(F.col("n") * F.col("n") * (spread + u_spread))) / n).alias("std_error"),
    )
    return campaigns.join(found, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce("treated", F.lit(0)).alias("treated"),
        F.coalesce("controls", F.lit(0)).alias("controls"),
        "treated_change",
        "expected_change",
        (F.col("treated_change") - F.col("expected_change")).alias("uplift"),
        "std_error",
    )
