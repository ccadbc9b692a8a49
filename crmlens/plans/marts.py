"""The mart sets of each refresh job, as (name, builder) pairs.

Builders are lazy. Parts several reports share (the daily mart, cohorts,
new customers per month, monthly demographics) are computed once per run
and checkpointed on first use, so one refresh scans the raw tables once
per shared part instead of once per report.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from crmlens import config
from crmlens.operators import acquisition as acq
from crmlens.operators import base, channels, cohorts, customers, kpis, vip
from crmlens.session import work_dir

Builder = Callable[[], DataFrame]

MAIN_MARTS = (
    "daily_channel_sales",
    "omni_profiles_monthly",
    "channel_ltv",
    "cohort_activity",
    "demographics_monthly",
    "vip_customers",
    "new_customers_ytd",
    "channel_ltv_monthly",
    "new_customers_by_channel",
)

BASE_MARTS = ("daily_channel_sales", "omni_profiles", "channel_totals", "cohort_activity", "demographics", "vip_customers")

ACQUISITION_MARTS = ("new_customers_ytd", "channel_ltv_global", "channel_ltv_monthly_detail", "acquisition_month_value")


class Shared:
    """Computes each named part once and keeps it checkpointed; safe to use
    from the concurrent builders of one refresh."""

    def __init__(self, builders: dict[str, Builder]):
        self._builders = builders
        self._done: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in builders}

    def __call__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._done:
                df = self._builders[name]()
                work_dir(df.sparkSession)
                self._done[name] = df.checkpoint(eager=True)
            return self._done[name]


def main_marts(
    sales: DataFrame, register: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF
) -> list[tuple[str, Builder]]:
    """The marts of the main refresh. The lines are read once, into sale totals
    that every mart is built from."""
    shared = Shared({"totals": lambda: base.sale_totals(sales), "firsts": lambda: base.first_purchase(shared("totals"))})
    build = {
        "daily_channel_sales": lambda: channels.daily_channel_sales(shared("totals"), cutoff),
        "omni_profiles_monthly": lambda: channels.omni_profiles_monthly(shared("totals"), cutoff),
        "channel_ltv": lambda: channels.channel_ltv(shared("totals"), cutoff),
        "cohort_activity": lambda: cohorts.cohort_activity(shared("totals"), cutoff),
        "demographics_monthly": lambda: customers.demographics_monthly(shared("totals"), register, cutoff, as_of),
        "vip_customers": lambda: vip.vip_customers(shared("totals"), cutoff),
        "new_customers_ytd": lambda: acq.new_customers_ytd(shared("totals"), cutoff, firsts=shared("firsts")),
        "channel_ltv_monthly": lambda: channels.channel_ltv_monthly(shared("totals"), cutoff),
        "new_customers_by_channel": lambda: acq.new_customers_by_channel(shared("totals"), cutoff, firsts=shared("firsts")),
    }
    return [(name, build[name]) for name in MAIN_MARTS]


def base_marts(
    sales: DataFrame, register: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF
) -> list[tuple[str, Builder]]:
    build = {
        "daily_channel_sales": lambda: channels.daily_channel_sales(sales, cutoff),
        "omni_profiles": lambda: channels.omni_profiles(sales, cutoff),
        "channel_totals": lambda: channels.channel_totals(sales, cutoff),
        "cohort_activity": lambda: cohorts.cohort_activity(sales, cutoff),
        "demographics": lambda: customers.demographics(sales, register, cutoff, as_of),
        "vip_customers": lambda: vip.vip_customers(sales, cutoff),
    }
    return [(name, build[name]) for name in BASE_MARTS]


def acquisition_marts(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> list[tuple[str, Builder]]:
    shared = Shared({"firsts": lambda: base.first_purchase(sales)})
    build = {
        "new_customers_ytd": lambda: acq.new_customers_ytd(sales, cutoff, firsts=shared("firsts")),
        "channel_ltv_global": lambda: channels.channel_ltv_global(sales, cutoff),
        "channel_ltv_monthly_detail": lambda: channels.channel_ltv_monthly_detail(sales, cutoff),
        "acquisition_month_value": lambda: acq.acquisition_month_value(sales, cutoff, firsts=shared("firsts")),
    }
    return [(name, build[name]) for name in ACQUISITION_MARTS]


DASHBOARD_REPORTS = (
    "executive_kpis_yoy",
    "daily_revenue_by_channel",
    "monthly_revenue",
    "new_vs_returning",
    "latest_cohort_cac",
    "omni_summary",
    "sex_distribution",
    "age_distribution",
    "retention_matrix",
    "vip_list",
    "budget_overrides_apply",
    "monthly_cac",
    "acquisition_kpis",
    "months_missing_budget",
    "cac_table",
    "channel_summary",
    "channel_metric_trend",
    "acquisition_mix",
)


def dashboard_reports(
    sales: DataFrame,
    register: DataFrame,
    budget_sheet: DataFrame,
    edits: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
    channel_set=config.CHANNELS,
    cohort_budget: float = config.DEFAULT_COHORT_BUDGET,
) -> list[tuple[str, Builder]]:
    """Every report table of the dashboard, sharing their common parts."""
    shared = Shared(
        {
            "daily": lambda: channels.daily_channel_sales(sales, cutoff),
            "cohorts": lambda: cohorts.cohort_activity(sales, cutoff),
            "firsts": lambda: base.first_purchase(sales),
            "new_ytd": lambda: acq.new_customers_ytd(sales, cutoff, firsts=shared("firsts")),
            "demo_monthly": lambda: customers.demographics_monthly(sales, register, cutoff, as_of),
            "corrected": lambda: acq.apply_budget_overrides(acq.budget_calendar(shared("new_ytd"), budget_sheet), edits),
            "cac": lambda: acq.monthly_cac(shared("new_ytd"), shared("corrected"), as_of=as_of),
        }
    )
    period: list[tuple] = []
    period_lock = threading.Lock()

    def default_period():
        with period_lock:
            if not period:
                period.append(kpis.default_period(shared("daily")))
            return period[0]

    build = {
        "executive_kpis_yoy": lambda: kpis.executive_kpis_yoy(sales, cutoff, *default_period(), channel_set),
        "daily_revenue_by_channel": lambda: kpis.daily_revenue_by_channel(shared("daily"), *default_period(), channel_set),
        "monthly_revenue": lambda: kpis.monthly_revenue(shared("daily"), channel_set),
        "new_vs_returning": lambda: cohorts.new_vs_returning(shared("cohorts")),
        "latest_cohort_cac": lambda: cohorts.latest_cohort_cac(shared("cohorts"), cohort_budget),
        "omni_summary": lambda: channels.omni_summary(channels.omni_profiles_monthly(sales, cutoff), *default_period()),
        "sex_distribution": lambda: customers.sex_distribution(shared("demo_monthly"), *default_period()),
        "age_distribution": lambda: customers.age_distribution(shared("demo_monthly"), *default_period()),
        "retention_matrix": lambda: cohorts.retention_matrix(shared("cohorts"), *default_period()),
        "vip_list": lambda: vip.vip_list(vip.vip_customers(sales, cutoff)),
        "budget_overrides_apply": lambda: shared("corrected"),
        "monthly_cac": lambda: shared("cac"),
        "acquisition_kpis": lambda: acq.acquisition_kpis(shared("cac")),
        "months_missing_budget": lambda: acq.months_missing_budget(shared("cac")),
        "cac_table": lambda: acq.cac_table(shared("cac")),
        "channel_summary": lambda: kpis.channel_summary(channels.channel_ltv(sales, cutoff)),
        "channel_metric_trend": lambda: kpis.channel_metric_trend(channels.channel_ltv_monthly(sales, cutoff), as_of),
        "acquisition_mix": lambda: acq.acquisition_mix(
            acq.new_customers_by_channel(sales, cutoff, firsts=shared("firsts")), as_of
        ),
    }
    return [(name, build[name]) for name in DASHBOARD_REPORTS]
