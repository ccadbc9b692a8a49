"""Runnable jobs: each takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``), runs one report or mart with its default
parameters, and returns the result as a DataFrame.

Jobs that write (marts, exports, merges, the stream) write under the
session's shared work folder (``spark.checkpoint.dir``), in a subfolder
named after the job, so running a job again replaces its previous output.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens import config
from crmlens.operators import acquisition as acq
from crmlens.operators import (
    alerts,
    base,
    campaigns,
    channels,
    cohorts,
    customers,
    drilldown,
    erasure,
    id_repair,
    identity,
    journeys,
    kpis,
    missions,
    models,
    offers,
    profiles,
    quality_gate,
    reach,
    reports,
    segments,
    uplift,
    value_forecast,
    vip,
)
from crmlens.plans import changed_marts, incremental, refresh
from crmlens.plans.marts import MAIN_MARTS, acquisition_marts, base_marts, dashboard_reports, main_marts
from crmlens.session import materialize, work_dir
from crmlens.sources.budget import read_budget
from crmlens.sources.marts import MART_SCHEMAS, REPORT_SCHEMAS, export_csv, read_mart, write_table
from crmlens.sources.tables import load_table, table_path
from crmlens.streaming import churn_alerts, daily_sales, permissions


def _sales(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "sale_records")


def _register(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "customer_records")


# Version of the stored layouts (stream and merge state, marts). A change to
# how any of them is laid out on disk takes a new version, so resumed jobs
# never read state written in another layout.
LAYOUT_VERSION = 2

# Sale lines loaded from this time on count as new in refresh_changed_marts.
NEWLY_LOADED_FROM = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def output_dir(spark: SparkSession, job: str, tables: str) -> str:
    """The job's output folder under the session's shared work folder, one
    per input folder, so the stateful jobs (merge, stream) never mix tables
    from different inputs."""
    place = tables if "://" in tables else os.path.abspath(tables)
    source = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/crmlens-v{LAYOUT_VERSION}/{job}/{source}"


def _stored(result: DataFrame, path: str) -> DataFrame:
    """Writes a result as the Parquet table at path and returns it as read back."""
    write_table(result, path, "parquet")
    return result.sparkSession.read.parquet(path)


# --- base tables -----------------------------------------------------------


def sales_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Tagged valid sale lines from the cutoff, written as a base table
    partitioned by month and returned as read back."""
    extract = base.sales_extract(_sales(spark, tables)).withColumn("sale_month", F.trunc("sale_date", "month"))
    path = output_dir(spark, "sales_extract", tables)
    write_table(extract.hint("rebalance", "sale_month"), path, "parquet", partition_by=("sale_month",))
    return spark.read.parquet(path).select(*base.SALES_EXTRACT_COLUMNS)


def first_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """Each identified customer's first sale date and month over all history."""
    return base.first_purchase(_sales(spark, tables))


def customer_months(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (customer, active month) pairs of W."""
    return base.customer_months(_sales(spark, tables))


def customer_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-customer base table, written for reuse and returned as read back."""
    path = output_dir(spark, "customer_facts", tables)
    write_table(base.customer_facts(_sales(spark, tables)), path, "parquet")
    return spark.read.parquet(path)


# --- channel marts ---------------------------------------------------------


def daily_channel_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Per sale date and wide channel: distinct sales, distinct customers, revenue."""
    return channels.daily_channel_sales(_sales(spark, tables))


def approx_daily_reach(spark: SparkSession, tables: str) -> DataFrame:
    """daily_channel_sales with a sketch-based customer count."""
    return channels.approx_daily_reach(_sales(spark, tables))


def approx_monthly_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly reach from daily sketches, which are written once and merged."""
    path = output_dir(spark, "daily_reach_sketches", tables)
    write_table(channels.daily_reach_sketches(_sales(spark, tables)), path, "parquet")
    return channels.approx_monthly_reach(spark.read.parquet(path))


def store_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Tickets, identified customers, revenue and ticket value per selling store, anonymous sales included."""
    return channels.store_sales(_sales(spark, tables), load_table(spark, tables, "stores"), load_table(spark, tables, "uf_regions"))


def omni_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Customers, summed sales and revenue per omnichannel profile over W."""
    return channels.omni_profiles(_sales(spark, tables))


def omni_profiles_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Omnichannel profile decided per customer and month, counted per month."""
    return channels.omni_profiles_monthly(_sales(spark, tables))


def channel_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per channel: customers, per-customer sales summed, revenue."""
    return channels.channel_totals(_sales(spark, tables))


def channel_ltv(spark: SparkSession, tables: str) -> DataFrame:
    """channel_totals (narrow by default) with LTV, frequency and ticket."""
    return channels.channel_ltv(_sales(spark, tables))


def channel_ltv_global(spark: SparkSession, tables: str) -> DataFrame:
    """Per channel with each sale id counted once in the channel; by LTV descending."""
    return channels.channel_ltv_global(_sales(spark, tables))


def channel_ltv_all_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Per channel where anonymous lines count in sales and revenue, not customers."""
    return channels.channel_ltv_all_sales(_sales(spark, tables))


def channel_ltv_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Per month and channel: customers, sales, revenue per customer, frequency, ticket."""
    return channels.channel_ltv_monthly(_sales(spark, tables))


def channel_ltv_monthly_detail(spark: SparkSession, tables: str) -> DataFrame:
    """channel_ltv_monthly with wide channels, revenue and a 'Jan/2025' label."""
    return channels.channel_ltv_monthly_detail(_sales(spark, tables))


# --- cohorts and customers ---------------------------------------------------


def cohort_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of each first-purchase month active in each later month."""
    return cohorts.cohort_activity(_sales(spark, tables))


def demographics(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible register rows of customers active in W, per sex, age and state."""
    return customers.demographics(_sales(spark, tables), _register(spark, tables))


def demographics_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Active months of W paired with eligible register rows, per month, sex, age and state."""
    return customers.demographics_monthly(_sales(spark, tables), _register(spark, tables))


def vip_customers(spark: SparkSession, tables: str) -> DataFrame:
    """The k customers of W with the highest revenue; ties by customer id."""
    return vip.vip_customers(_sales(spark, tables))


def vip_list(spark: SparkSession, tables: str) -> DataFrame:
    """Adds ticket per purchase and a dd/MM/yyyy last purchase label."""
    return vip.vip_list(vip.vip_customers(_sales(spark, tables)))


def vip_export(spark: SparkSession, tables: str) -> DataFrame:
    """The VIP list without anonymised customers, written as one CSV file and read back."""
    rows = vip.without_anonymized(vip.vip_list(vip.vip_customers(_sales(spark, tables))), _register(spark, tables))
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    return export_csv(rows, output_dir(spark, "vip_export", tables), order_by=order)


# --- acquisition ---------------------------------------------------------------


def new_customers_ytd(spark: SparkSession, tables: str) -> DataFrame:
    """New customers per acquisition month with a running total per calendar year."""
    return acq.new_customers_ytd(_sales(spark, tables))


def new_customers_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """New customers per month and channel of any line on their first day."""
    return acq.new_customers_by_channel(_sales(spark, tables))


def acquisition_month_value(spark: SparkSession, tables: str) -> DataFrame:
    """New customers' first-month value per channel they used that month."""
    return acq.acquisition_month_value(_sales(spark, tables))


def ltv_by_entry_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Value of new customers grouped by the single channel of their first purchase."""
    return acq.ltv_by_entry_channel(_sales(spark, tables))


def budget_load(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly total rows of the sheet (channel null), typed; repeats kept."""
    return read_budget(load_table(spark, tables, "media_budget"))


def _calendar(spark: SparkSession, tables: str, new_ytd: DataFrame | None = None) -> DataFrame:
    new_ytd = acq.new_customers_ytd(_sales(spark, tables)) if new_ytd is None else new_ytd
    return acq.budget_calendar(new_ytd, load_table(spark, tables, "media_budget"))


def budget_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Acquisition months from the calendar start with the first stored spend of each month."""
    return _calendar(spark, tables)


def _corrected(spark: SparkSession, tables: str, new_ytd: DataFrame | None = None) -> DataFrame:
    return acq.apply_budget_overrides(_calendar(spark, tables, new_ytd), load_table(spark, tables, "budget_edits"))


def budget_overrides_apply(spark: SparkSession, tables: str) -> DataFrame:
    """The corrected calendar, written as a table and returned as read back."""
    path = output_dir(spark, "budget_overrides_apply", tables)
    write_table(_corrected(spark, tables), path, "parquet")
    return spark.read.parquet(path).orderBy("month")


def _monthly_cac(spark: SparkSession, tables: str, firsts: DataFrame | None = None) -> DataFrame:
    # One row per month, stored because both the calendar and the costs read it.
    new_ytd = materialize(acq.new_customers_ytd(_sales(spark, tables), firsts=firsts))
    return acq.monthly_cac(new_ytd, _corrected(spark, tables, new_ytd))


def monthly_cac(spark: SparkSession, tables: str) -> DataFrame:
    """Closed months from the CAC start: corrected spend over new customers."""
    return _monthly_cac(spark, tables)


def acquisition_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Latest budgeted month against the one before it, plus year-to-date."""
    return acq.acquisition_kpis(_monthly_cac(spark, tables))


def months_missing_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Closed months from from_month with no spend yet."""
    return acq.months_missing_budget(_monthly_cac(spark, tables))


def cac_table(spark: SparkSession, tables: str) -> DataFrame:
    """monthly_cac as report text: thousands separators, 'R$ ' money, '-' for null."""
    return acq.cac_table(_monthly_cac(spark, tables))


def cac_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """CAC per closed month and channel."""
    sales = _sales(spark, tables)
    firsts = materialize(base.first_purchase(sales))
    by_channel = acq.new_customers_by_channel(sales, firsts=firsts)
    return acq.cac_by_channel(_monthly_cac(spark, tables, firsts), by_channel, load_table(spark, tables, "media_budget"))


def acquisition_mix(spark: SparkSession, tables: str) -> DataFrame:
    """new_customers_by_channel for closed months, without OUTROS, labelled 'Jan/25'."""
    return acq.acquisition_mix(acq.new_customers_by_channel(_sales(spark, tables)))


def next_purchase_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Chance of still waiting for the next purchase, per acquisition month and days."""
    return cohorts.next_purchase_curve(_sales(spark, tables))


def campaign_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """What each campaign added to its customers' buying, against similar customers without a message."""
    return uplift.campaign_uplift(_sales(spark, tables), load_table(spark, tables, "campaign_events"))


def revenue_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a channel or store sold unusually little for that weekday."""
    return alerts.revenue_alerts(_sales(spark, tables))


def customer_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the customers of each month and channel as bitmaps and counts from
    these the customers of every span of months and set of channels."""
    bitmaps = _stored(reach.reach_bitmaps(_sales(spark, tables)), output_dir(spark, "reach_bitmaps", tables))
    return reach.customers_reached(bitmaps)


def taxpayer_id_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Typed ids that the register lacks and the customer that each can mean, as a stored mapping."""
    found = id_repair.repaired_ids(_sales(spark, tables), _register(spark, tables))
    return _stored(found, output_dir(spark, "taxpayer_id_repair", tables))


def latest_cohort_cac(spark: SparkSession, tables: str) -> DataFrame:
    """A single budget figure over the size of the latest cohort, even a partial one."""
    return cohorts.latest_cohort_cac(cohorts.cohort_activity(_sales(spark, tables)))


# --- executive reports -----------------------------------------------------------


def _daily(spark: SparkSession, tables: str) -> DataFrame:
    return channels.daily_channel_sales(_sales(spark, tables))


def monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per calendar year and month of the chosen channels."""
    return kpis.monthly_revenue(_daily(spark, tables))


def daily_revenue_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per day and channel inside the period, in date order."""
    start, end = _default_period(spark, tables)
    return kpis.daily_revenue_by_channel(_daily(spark, tables), start, end)


def dashboard_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Date range, default period and sorted channel list of the daily mart."""
    return kpis.dashboard_domain(_daily(spark, tables))


def executive_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, sales, active customers, ticket and frequency for one period."""
    return kpis.executive_kpis(_sales(spark, tables))


def executive_kpis_yoy(spark: SparkSession, tables: str) -> DataFrame:
    """executive_kpis for the period and for the same period a year earlier."""
    return kpis.executive_kpis_yoy(_sales(spark, tables))


def mtd_ytd_pacing(spark: SparkSession, tables: str) -> DataFrame:
    """Month-to-date and year-to-date KPIs against the same windows a year earlier."""
    return kpis.mtd_ytd_pacing(_sales(spark, tables))


def monthly_revenue_yoy(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue of each closed month against the same month a year earlier."""
    return kpis.monthly_revenue_yoy(_daily(spark, tables))


def period_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """KPIs per day, week (from Monday), month, quarter or year, against the previous period."""
    return kpis.period_kpis(_sales(spark, tables))


def segment_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """KPIs per value of channel, category and store state, plus a grand total."""
    return kpis.segment_kpis(_sales(spark, tables), load_table(spark, tables, "stores"))


def net_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Gross sales, returns and net revenue per month, anonymous lines included."""
    return kpis.net_revenue(_sales(spark, tables))


def identified_sales_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, the share of sales and revenue that carry a customer id."""
    return kpis.identified_sales_share(_sales(spark, tables))


def channel_summary(spark: SparkSession, tables: str) -> DataFrame:
    """channel_ltv plus each channel's revenue share in percent, one decimal, ties to even."""
    return kpis.channel_summary(channels.channel_ltv(_sales(spark, tables)))


def channel_metric_trend(spark: SparkSession, tables: str) -> DataFrame:
    """One row per closed month, named channel and metric of channel_ltv_monthly."""
    return kpis.channel_metric_trend(channels.channel_ltv_monthly(_sales(spark, tables)))


def new_vs_returning(spark: SparkSession, tables: str) -> DataFrame:
    """Active cohort customers per month: new at offset 0, returning after."""
    return cohorts.new_vs_returning(cohorts.cohort_activity(_sales(spark, tables)))


def _default_period(spark: SparkSession, tables: str) -> tuple[dt.date | None, dt.date | None]:
    return kpis.latest_period(_sales(spark, tables))


def omni_summary(spark: SparkSession, tables: str) -> DataFrame:
    """omni_profiles_monthly summed over the months in [start, end]."""
    start, end = _default_period(spark, tables)
    return channels.omni_summary(channels.omni_profiles_monthly(_sales(spark, tables)), start, end)


def sex_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Adult customer-months per sex as stored, with shares; null sex dropped."""
    start, end = _default_period(spark, tables)
    demo = customers.demographics_monthly(_sales(spark, tables), _register(spark, tables))
    return customers.sex_distribution(demo, start, end)


def age_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Adult customer-months per single year of age."""
    start, end = _default_period(spark, tables)
    demo = customers.demographics_monthly(_sales(spark, tables), _register(spark, tables))
    return customers.age_distribution(demo, start, end)


def retention_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Retention percent per cohort starting in [start, end] and months since."""
    start, end = _default_period(spark, tables)
    return cohorts.retention_matrix(cohorts.cohort_activity(_sales(spark, tables)), start, end)


def age_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Customers per age band ('18-24', ...) and sex; ages outside every band dropped."""
    return customers.age_bands(customers.demographics(_sales(spark, tables), _register(spark, tables)))


# --- segments and quality ----------------------------------------------------


def churn_status(spark: SparkSession, tables: str) -> DataFrame:
    """active / at_risk / churned by days since the last purchase."""
    return segments.churn_status(base.customer_facts(_sales(spark, tables)))


def lifecycle_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: new, returning, reactivated and newly churned customers."""
    return cohorts.lifecycle_flows(_sales(spark, tables))


def repurchase_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Customers and share per repurchase band (one-timer, occasional, recurring)."""
    return segments.repurchase_rate(_sales(spark, tables))


def purchase_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Per acquisition cohort: repeat buyers, days to second purchase, mean gap."""
    return cohorts.purchase_intervals(_sales(spark, tables))


def rfm_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 and the implied segment."""
    return segments.rfm_segments(_sales(spark, tables))


def rfm_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Customers per (segment at before, segment at after); null when absent."""
    return segments.rfm_transitions(_sales(spark, tables))


def clv_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Value band per customer by the share of customers with strictly less revenue."""
    return segments.clv_bands(_sales(spark, tables))


def abc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """ABC class per customer by cumulative share of revenue or margin."""
    return segments.abc_curve(_sales(spark, tables))


def revenue_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue share of the top 10, 20 and 30 percent of customers."""
    return segments.revenue_concentration(_sales(spark, tables))


def customer_revenue_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate revenue percentiles of customers, from a fixed-size sketch."""
    return segments.customer_revenue_quantiles(_sales(spark, tables))


def promo_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each customer's revenue bought with a discount."""
    return segments.promo_sensitivity(_sales(spark, tables))


def category_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Single- against multi-category customers, categories compared trimmed and upper-cased."""
    return segments.category_breadth(_sales(spark, tables))


def dominant_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's highest-revenue wide channel (ties to the smaller name) and its share."""
    return segments.dominant_channel(_sales(spark, tables))


def quality_customers(spark: SparkSession, tables: str) -> DataFrame:
    """High band, recurring, low promotion share, opted in, not anonymised, active."""
    return segments.quality_customers(_sales(spark, tables), _register(spark, tables))


def customer_data_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Fill rates, valid taxpayer ids, consent and duplicate ids of the register."""
    return customers.customer_data_quality(_register(spark, tables))


def dedupe_customers(spark: SparkSession, tables: str) -> DataFrame:
    """The deduplicated register, written (replacing the previous one) and read back."""
    path = output_dir(spark, "dedupe_customers", tables)
    write_table(customers.dedupe_customers(_register(spark, tables)), path, "parquet")
    return spark.read.parquet(path)


def standardize_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised sex, state, city, e-mail and phone per register row."""
    return customers.standardize_customers(_register(spark, tables), load_table(spark, tables, "uf_regions"))


def geo_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Top k cities ('CITY/UF'), states or regions by revenue of their customers."""
    return customers.geo_ranking(_sales(spark, tables), _register(spark, tables), load_table(spark, tables, "uf_regions"))


def journey_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Registered, identified in sales, bought in W, bought again, loyal."""
    return customers.journey_funnel(_sales(spark, tables), _register(spark, tables))


def audience_list(spark: SparkSession, tables: str) -> DataFrame:
    """The campaign audience, exported as one headed CSV file and read back."""
    sales = _sales(spark, tables)
    audience = customers.audience_list(segments.rfm_segments(sales), _register(spark, tables))
    return export_csv(audience, output_dir(spark, "audience_list", tables), order_by=["customer_id"])


def campaign_device_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Sends, opens, clicks and conversions per campaign and device."""
    return campaigns.campaign_device_engagement(load_table(spark, tables, "campaign_events"))


def churn_propensity(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each customer not yet churned buys nothing in the next churn period."""
    return models.churn_propensity(_sales(spark, tables), _register(spark, tables))


def customer_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Behavioural cluster of every customer of W, by k-means on standardised features."""
    return models.customer_clusters(_sales(spark, tables))


def campaign_engagement(spark: SparkSession, tables: str) -> DataFrame:
    """Sends, opens, clicks, conversions, bounces, opt-outs, reach, rates and revenue per campaign."""
    return campaigns.campaign_engagement(load_table(spark, tables, "campaign_events"))


# --- refresh jobs, reload and audit ----------------------------------------------


def refresh_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuilds and writes the nine main marts; one row of status and rows written per mart."""
    return refresh.refresh(spark, main_marts(_sales(spark, tables), _register(spark, tables)), output_dir(spark, "marts", tables))


def refresh_changed_marts(spark: SparkSession, tables: str, loaded_before: dt.datetime = NEWLY_LOADED_FROM) -> DataFrame:
    """Stores the nine main marts from the sale lines loaded before a time, then
    updates them from the later ones; one row per mart with the changed rows.
    Run again, it takes only lines that have been loaded since."""
    store = output_dir(spark, "changed_marts", tables)
    sales, register = _sales(spark, tables), _register(spark, tables)
    earlier = loaded_before - dt.timedelta(microseconds=1)
    changed_marts.update_marts(sales, register, store, up_to=earlier)
    changed_marts.update_marts(sales, register, store)
    return changed_marts.changes_since(spark, store, earlier)


def refresh_base_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuilds and writes the six base marts in order, stopping at the first failure."""
    builders = base_marts(_sales(spark, tables), _register(spark, tables))
    return refresh.refresh(spark, builders, output_dir(spark, "base_marts", tables), stop_on_failure=True)


def refresh_acquisition_marts(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuilds and writes the four acquisition marts; one status row per mart."""
    return refresh.refresh(spark, acquisition_marts(_sales(spark, tables)), output_dir(spark, "acquisition_marts", tables))


def dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Precomputes and writes the eighteen dashboard report tables; one status row per report."""
    builders = dashboard_reports(
        _sales(spark, tables),
        _register(spark, tables),
        load_table(spark, tables, "media_budget"),
        load_table(spark, tables, "budget_edits"),
    )
    return refresh.refresh(spark, builders, output_dir(spark, "dashboard", tables), fmt="parquet", name_column="report")


def _stored_marts(spark: SparkSession, tables: str) -> str:
    """The main marts' folder for this input, refreshed first when nothing
    has been stored there yet."""
    out = output_dir(spark, "marts", tables)
    audit = refresh.mart_audit(spark, out, MAIN_MARTS)
    if audit.filter("present").count() == 0:
        refresh_marts(spark, tables)
    return out


def mart_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audits the stored main marts (refreshing them first if none exist)."""
    return refresh.mart_audit(spark, _stored_marts(spark, tables), MAIN_MARTS)


def mart_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Reads every stored main mart back with its declared schema, as the
    reports do (refreshing the marts first if none exist)."""
    schemas = {name: MART_SCHEMAS[name] for name in MAIN_MARTS}
    return refresh.reload_report(spark, _stored_marts(spark, tables), schemas, "csv", "mart")


def report_reload(spark: SparkSession, tables: str) -> DataFrame:
    """Reads every stored dashboard report back with its declared schema
    (building the reports first if none exist)."""
    out = output_dir(spark, "dashboard", tables)
    found = refresh.reload_report(spark, out, REPORT_SCHEMAS)
    if found.where("present").isEmpty():
        dashboard_refresh(spark, tables)
        found = refresh.reload_report(spark, out, REPORT_SCHEMAS)
    return found


def executive_cards(spark: SparkSession, tables: str) -> DataFrame:
    """The four headline cards as text, each with its change against a year earlier."""
    return reports.executive_cards(kpis.executive_kpis_yoy(_sales(spark, tables)))


def channel_report(spark: SparkSession, tables: str) -> DataFrame:
    """The channel table as text, from the stored channel mart."""
    return reports.channel_report(kpis.channel_summary(read_mart(spark, _stored_marts(spark, tables), "channel_ltv")))


def retention_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Retention per cohort, one column per month since acquisition, from the stored cohort mart."""
    return reports.retention_heatmap(read_mart(spark, _stored_marts(spark, tables), "cohort_activity"))


def cohort_payback(spark: SparkSession, tables: str) -> DataFrame:
    """Cumulative revenue and margin per acquisition month, and when it has paid back the media spend."""
    return acq.cohort_payback(_sales(spark, tables), budget_overrides_apply(spark, tables))


def campaign_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases credited to the campaign message the customer last received before."""
    return campaigns.campaign_attribution(_sales(spark, tables), load_table(spark, tables, "campaign_events"))


def customer_360(spark: SparkSession, tables: str) -> DataFrame:
    """One profile per known person, written for reuse and returned as read back."""
    profile = profiles.customer_360(
        _sales(spark, tables),
        _register(spark, tables),
        load_table(spark, tables, "campaign_events"),
        load_table(spark, tables, "uf_regions"),
    )
    path = output_dir(spark, "customer_360", tables)
    write_table(profile, path, "parquet")
    return spark.read.parquet(path)


def customer_identity(spark: SparkSession, tables: str) -> DataFrame:
    """The master id of every register row, written for reuse and returned as read back."""
    return _stored(identity.customer_identity(_register(spark, tables)), output_dir(spark, "customer_identity", tables))


def product_offers(spark: SparkSession, tables: str) -> DataFrame:
    """The cross-sell list of contactable customers, written and returned as read back."""
    found = offers.product_offers(_sales(spark, tables), _register(spark, tables))
    return _stored(found, output_dir(spark, "product_offers", tables))


def purchase_missions(spark: SparkSession, tables: str) -> DataFrame:
    """Sets of products that customers often buy together in one ticket."""
    return missions.purchase_missions(_sales(spark, tables))


def channel_journeys(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the steps between channels with their chances, and returns what each channel adds to loyalty."""
    return journeys.removal_effects(_stored(journeys.channel_steps(_sales(spark, tables)), output_dir(spark, "channel_steps", tables)))


def customer_value_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Expected purchases and revenue of each customer in the next half year, and as forecast half a year earlier."""
    sales = _sales(spark, tables)
    earlier = value_forecast.customer_value_forecast(sales, config.DEFAULT_AS_OF - dt.timedelta(days=180))
    return earlier.unionByName(value_forecast.customer_value_forecast(sales))


def privacy_erasure(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the tables that name customers without the people erased under the
    privacy law; one row per table with its rows and the erased ones."""
    out = output_dir(spark, "privacy_erasure", tables)
    erased = _stored(erasure.erased_people(_register(spark, tables)), f"{out}/erased_ids")
    done = []
    for name in ("customer_records", "sale_records", "campaign_events"):
        before = load_table(spark, tables, name)
        rows = write_table(erasure.erase(before, erased), f"{out}/{name}", "parquet")
        done.append((name, rows, erasure.erased_rows(before, spark.read.parquet(f"{out}/{name}"))))
    return spark.createDataFrame(done, "table_name string, row_count bigint, erased_rows bigint")


def kpi_drilldown(spark: SparkSession, tables: str) -> DataFrame:
    """KPIs by customer region, RFM segment and channel, with subtotals and a grand total."""
    others = (load_table(spark, tables, name) for name in ("stores", "uf_regions"))
    return drilldown.kpi_drilldown(_sales(spark, tables), _register(spark, tables), *others)


def sales_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Writes accepted lines and quarantined lines with their reasons; returns the figures per rule."""
    checked = materialize(quality_gate.checked_lines(_sales(spark, tables), load_table(spark, tables, "stores")))
    out = output_dir(spark, "sales_quality_gate", tables)
    write_table(checked.where("size(reasons) = 0").drop("copies", "reasons"), f"{out}/accepted", "parquet")
    write_table(checked.where("size(reasons) > 0"), f"{out}/quarantined", "parquet")
    return quality_gate.gate_report(checked)


def sales_incremental_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merges the sale lines loaded since the last run into the deduplicated line table."""
    store = output_dir(spark, "sale_lines", tables)
    source = _sales(spark, tables)
    incremental.merge_until_caught_up(source, store)
    return incremental.read_lines(spark, store)


def _stream_source(tables: str, name: str) -> dict[str, str]:
    """Where a stream finds a table's files: its folder or, for a table kept as
    one file, the folder around it filtered to that file."""
    path = table_path(tables, name)
    return {"source": tables, "file_filter": os.path.basename(path)} if os.path.isfile(path) else {"source": path}


def daily_sales_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the daily sales stream over the sale lines until caught up and
    returns the running daily table."""
    out = output_dir(spark, "daily_sales_stream", tables)
    daily_sales.start(spark, out=out, available_now=True, **_stream_source(tables, "sale_records")).awaitTermination()
    return daily_sales.read_daily(spark, out)


def churn_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the churn alert stream over the sale lines until caught up, writes
    every customer's status changes so far and returns them."""
    out = output_dir(spark, "churn_alerts_stream", tables)
    churn_alerts.start(spark, out=out, available_now=True, **_stream_source(tables, "sale_records")).awaitTermination()
    return _stored(churn_alerts.read_alerts(spark, out), f"{out}/current")


def contact_permissions(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the opt-out stream over the campaign events until caught up, writes
    the current permissions per customer and message channel and returns them."""
    out = output_dir(spark, "contact_permissions", tables)
    permissions.start(spark, out=out, available_now=True, **_stream_source(tables, "campaign_events")).awaitTermination()
    current = permissions.contact_permissions(_register(spark, tables), permissions.read_opt_outs(spark, out))
    return _stored(current, f"{out}/current")
