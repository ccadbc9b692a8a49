"""What each customer will buy in the coming months.

Purchases follow a buy-till-you-drop-out model in periods of 30 days: a customer
who is still there buys in a period with a chance of their own, and leaves
after any period with another one. Both chances vary between customers as beta
distributions, whose four parameters are fitted by maximum likelihood. The
likelihood depends only on how many periods a customer bought in, when last and
since when, so customers are counted per such history, and the fit works on
those counts.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.operators.base import until, valid_sales
from crmlens.session import materialize

PERIOD_DAYS = 30
HISTORY = ["bought", "latest", "periods"]


def purchase_histories(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer of the valid lines up to as_of: the periods since the first
    purchase (``periods``), in how many of them they bought (``bought``) and the
    number of the last such one (``latest``, 0 if none), with purchase days and
    revenue of all time and of the last 365 days.

    Periods are counted back from as_of, so the last one is whole.
    """
    ago = F.floor(F.datediff(F.lit(as_of), "sale_date") / PERIOD_DAYS).cast("int")
    last_year = F.col("sale_date") > F.lit(as_of - dt.timedelta(days=365))
    return (
        until(valid_sales(sales), as_of)
        .groupBy("customer_id", "sale_date")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("day_revenue"))
        .groupBy("customer_id")
        .agg(
            (F.count_distinct(ago) - 1).cast("int").alias("bought"),
            (F.max(ago) - F.min(ago)).alias("latest"),
            F.max(ago).alias("periods"),
            F.count("*").alias("days"),
            F.sum("day_revenue").cast("double").alias("revenue"),
            F.count_if(last_year).alias("last_year_days"),
            F.count_distinct(F.when(last_year, ago)).alias("last_year_periods"),
            F.coalesce(F.sum(F.when(last_year, F.col("day_revenue"))), F.lit(0)).cast("decimal(28,2)").alias("last_year_revenue"),
        )
    )


class DropoutModel:
    """The fitted model: ``a`` and ``b`` shape the chance to buy in a period, ``c``
    and ``d`` the chance to leave after one."""

    def __init__(self, a: float, b: float, c: float, d: float, longest: int):
        self.a, self.b, self.c, self.d = a, b, c, d
        steps = range(longest + 2)
        self._lg = {name: np.array([math.lgamma(v + i) for i in steps]) for name, v in dict(a=a, b=b, ab=a + b, c=c, d=d, cd=c + d).items()}

    def _buying(self, hits, misses):
        """Log chance of a sequence with so many periods bought in and not."""
        lg = self._lg
        return lg["a"][hits] + lg["b"][misses] - lg["ab"][hits + misses] - (lg["a"][0] + lg["b"][0] - lg["ab"][0])

    def _staying(self, periods, leaves: int):
        """Log chance of staying so many periods, and leaving after them if ``leaves`` is 1."""
        lg = self._lg
        return lg["c"][leaves] + lg["d"][periods] - lg["cd"][periods + leaves] - (lg["c"][0] + lg["d"][0] - lg["cd"][0])

    def likelihood(self, bought, latest, periods):
        """Chance of each history: either still there, or gone after some period since the latest purchase."""
        total = np.exp(self._buying(bought, periods - bought) + self._staying(periods, 0))
        for gone_after in range(int(periods.max(initial=0))):
            since = (gone_after >= latest) & (gone_after < periods)
            stayed = np.where(since, gone_after, latest)
            total += since * np.exp(self._buying(bought, stayed - bought) + self._staying(stayed, 1))
        return total

    def expected_periods(self, bought, latest, periods, ahead: int):
        """Expected number of the next ``ahead`` periods in which customers with these histories buy."""
        here = np.exp(self._buying(bought, periods - bought)) * (self.a + bought) / (self.a + self.b + periods)
        stays = sum(np.exp(self._staying(periods + i, 0)) for i in range(1, ahead + 1))
        return here * stays / self.likelihood(bought, latest, periods)


def fit_dropout_model(bought, latest, periods, customers, ahead: int) -> DropoutModel:
    """Maximum likelihood over histories and their numbers of customers.

    Each parameter in turn is scaled up or down as long as that helps, in steps
    that shrink until they no longer matter.
    """
    longest = int(periods.max(initial=0)) + ahead

    def score(logs) -> tuple[float, DropoutModel]:
        model = DropoutModel(*np.exp(logs), longest)
        return float((customers * np.log(model.likelihood(bought, latest, periods))).sum()), model

    logs, step = np.zeros(4), 1.0
    best, model = score(logs)
    while step > 0.01:
        improved = False
        for change in np.concatenate([np.eye(4), -np.eye(4)]) * step:
            tried = np.clip(logs + change, -5, 7)
            value, candidate = score(tried)
            if value > best + 1e-9 * abs(best):
                logs, best, model, improved = tried, value, candidate, True
        if not improved:
            step /= 2
    return model


def customer_value_forecast(sales: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF, horizon_days: int = 180) -> DataFrame:
    """Expected purchase days and revenue of each customer in the ``horizon_days``
    after as_of, beside the revenue of the last 365 days. Only lines up to as_of are used.

    The model gives the periods a customer will buy in; the customer's own
    purchase days per such period and revenue per purchase day give the rest.
    Those of the last year count most: where they are few, they are drawn towards
    the customer's whole history, and that towards the average customer. The
    driver holds one row per history, whose number the calendar bounds.
    """
    ahead = math.ceil(horizon_days / PERIOD_DAYS)
    per_customer = materialize(purchase_histories(sales, as_of))
    counted = per_customer.groupBy(*HISTORY).agg(
        F.count("*").alias("customers"), F.sum("days").alias("days"), F.sum(F.greatest("revenue", F.lit(0.0))).alias("revenue")
    )
    rows = np.array([tuple(r) for r in counted.collect()], dtype=float).reshape(-1, 6)
    bought, latest, periods = rows[:, :3].astype(int).T
    customers, days, revenue = rows[:, 3:].T
    model = fit_dropout_model(bought, latest, periods, customers, ahead)
    expected = model.expected_periods(bought, latest, periods, ahead) * horizon_days / (ahead * PERIOD_DAYS)
    forecast = sales.sparkSession.createDataFrame(
        [(int(x), int(t), int(n), float(e)) for x, t, n, e in zip(bought, latest, periods, expected)],
        "bought int, latest int, periods int, expected_periods double",
    )
    days_a_period = float(days.sum() / max((customers * (bought + 1)).sum(), 1))
    revenue_a_day = float(revenue.sum() / max(days.sum(), 1))
    own_days = (F.col("days") + days_a_period) / (F.col("bought") + 2)
    own_days = (F.col("last_year_days") + own_days) / (F.col("last_year_periods") + 1)
    own_revenue = (F.greatest("revenue", F.lit(0.0)) + revenue_a_day) / (F.col("days") + 1)
    own_revenue = (F.greatest(F.col("last_year_revenue").cast("double"), F.lit(0.0)) + own_revenue) / (F.col("last_year_days") + 1)
    return (
        per_customer.join(forecast, HISTORY)
        .withColumn("expected_purchases", F.col("expected_periods") * own_days)
        .select(
            F.lit(as_of).alias("as_of"),
            "customer_id",
            "last_year_revenue",
            "expected_purchases",
            (F.col("expected_purchases") * own_revenue).alias("expected_revenue"),
        )
    )
