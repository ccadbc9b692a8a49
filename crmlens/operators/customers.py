"""Customer register jobs: demographics of active customers, register
de-duplication and standardisation, data quality, geography, the journey
funnel and campaign audiences.

The register is joined by taxpayer id compared exactly as stored. The
small fixed reference tables (states, stores) are left to Spark's
size-checked automatic broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.numeric import r2, safe_ratio
from crmlens.functions.taxpayer import is_valid_taxpayer_id
from crmlens.functions.text import clean_city, clean_email, clean_phone, fold_accents, mask_name, strip_space
from crmlens.functions.dates import month_start
from crmlens.operators.base import per_customer, window_sales
from crmlens.operators.filters import adult_ages, filter_period


def eligible_customers(customers: DataFrame) -> DataFrame:
    """Register rows with a birth date and an anonymisation flag exactly false."""
    return customers.filter(F.col("birth_date").isNotNull() & (F.col("is_anonymized") == F.lit(False)))


def _age(as_of: dt.date) -> Column:
    return (F.lit(as_of.year) - F.year("birth_date")).cast("int")


def demographics(
    sales: DataFrame,
    customers: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Eligible register rows of customers active in W, per sex, age and state."""
    active = window_sales(sales, cutoff).select("customer_id").distinct()
    return (
        eligible_customers(customers)
        .join(active, "customer_id", "left_semi")
        .groupBy("sex", _age(as_of).alias("age"), "state")
        .agg(F.count("*").alias("customers"))
    )


def demographics_monthly(
    sales: DataFrame,
    customers: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Active months of W paired with eligible register rows, per month, sex, age and state."""
    months = (
        window_sales(sales, cutoff)
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("sale_date")).alias("months"))
    )
    rows = eligible_customers(customers).select("customer_id", "sex", _age(as_of).alias("age"), "state")
    return (
        rows.join(months, "customer_id")
        .select(F.explode("months").alias("activity_month"), "sex", "age", "state")
        .groupBy("activity_month", "sex", "age", "state")
        .agg(F.count("*").alias("customers"))
    )


def _adults_in_period(demo_monthly: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is None or end is None:
        return demo_monthly.limit(0)
    return adult_ages(filter_period(demo_monthly, "activity_month", start, end))


def sex_distribution(demo_monthly: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Adult customer-months per sex as stored, with shares; null sex dropped."""
    per = (
        _adults_in_period(demo_monthly, start, end)
        .filter(F.col("sex").isNotNull())
        .groupBy("sex")
        .agg(F.sum("customers").alias("customers"))
    )
    total = F.sum("customers").over(Window.partitionBy())
    return per.select("sex", "customers", safe_ratio(F.col("customers"), total).alias("share"))


def age_distribution(demo_monthly: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Adult customer-months per single year of age."""
    return (
        _adults_in_period(demo_monthly, start, end)
        .groupBy("age")
        .agg(F.sum("customers").alias("customers"))
        .orderBy("age")
    )


def age_bands(demo: DataFrame, edges=config.DEFAULT_AGE_EDGES) -> DataFrame:
    """Customers per age band ('18-24', ...) and sex; ages outside every band dropped."""
    band = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (F.col("age") >= lo) & (F.col("age") < hi)
        label = F.lit(f"{lo}-{hi - 1}")
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return (
        demo.withColumn("age_band", band)
        .filter(F.col("age_band").isNotNull())
        .groupBy("age_band", "sex")
        .agg(F.sum("customers").alias("customers"))
    )


REGISTER_COLUMNS = (
    "customer_id",
    "record_id",
    "full_name",
    "sex",
    "birth_date",
    "state",
    "city",
    "email",
    "phone",
    "is_anonymized",
    "anonymized_on",
    "signup_date",
    "consent_marketing",
    "home_store_id",
    "updated_at",
)


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One register row per taxpayer id: latest signup, then latest update,
    then largest record id; registrations counts the id's rows.

    A max over a struct ordered by those keys is a plain aggregation with
    map-side combining, so an id with very many rows is still cheap.
    """
    rest = [c for c in REGISTER_COLUMNS if c not in ("customer_id", "signup_date", "updated_at", "record_id")]
    best = F.max(F.struct("signup_date", "updated_at", "record_id", *rest)).alias("best")
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(best, F.count("*").alias("registrations"))
        .select("customer_id", *[F.col(f"best.{c}").alias(c) for c in REGISTER_COLUMNS[1:]], "registrations")
    )


def standardize_customers(customers: DataFrame, uf_regions: DataFrame) -> DataFrame:
    """Normalised sex, state, city, e-mail and phone per register row."""
    codes = uf_regions.select(F.col("state").alias("uf_code"))
    names = uf_regions.select(
        F.upper(fold_accents(F.col("state_name"))).alias("uf_name_key"), F.col("state").alias("uf_by_name")
    )
    state_key = F.upper(strip_space(F.col("state")))
    base = customers.select(
        "record_id",
        "customer_id",
        F.upper(strip_space(F.col("sex"))).alias("sex_key"),
        state_key.alias("state_key"),
        F.upper(fold_accents(strip_space(F.col("state")))).alias("uf_name_key"),
        clean_city(F.col("city")).alias("city"),
        clean_email(F.col("email")).alias("email"),
        clean_phone(F.col("phone")).alias("phone"),
    )
    joined = base.join(codes, base.state_key == codes.uf_code, "left").join(names, "uf_name_key", "left")
    return joined.select(
        "record_id",
        "customer_id",
        F.when(F.col("sex_key").isin("F", "M"), F.col("sex_key")).alias("sex"),
        F.coalesce(F.col("uf_code"), F.col("uf_by_name")).alias("state"),
        "city",
        "email",
        "phone",
    )


def customer_data_quality(customers: DataFrame) -> DataFrame:
    """Fill rates, valid taxpayer ids, consent and duplicate ids of the register."""

    def filled(c: str) -> Column:
        return F.count_if(F.col(c).isNotNull() & (strip_space(F.col(c)) != ""))

    totals = customers.agg(
        F.count("*").alias("rows"),
        filled("customer_id").alias("fill_customer_id"),
        filled("email").alias("fill_email"),
        filled("phone").alias("fill_phone"),
        filled("city").alias("fill_city"),
        F.count_if(is_valid_taxpayer_id(F.col("customer_id"))).alias("valid_id"),
        F.count_if(F.col("consent_marketing") == F.lit(True)).alias("consent"),
    )
    measures = ["fill_customer_id", "fill_email", "fill_phone", "fill_city", "valid_id", "consent"]
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("numerator"), F.col("rows").alias("denominator")) for m in measures])
        ).alias("m")
    ).select("m.*")
    per_id = customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("n"))
    duplicates = per_id.agg(
        F.lit("duplicate_id").alias("measure"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("numerator"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("denominator"),
    )
    return stacked.unionByName(duplicates).withColumn("rate", safe_ratio("numerator", "denominator"))


def customer_places(customers: DataFrame, uf_regions: DataFrame) -> DataFrame:
    """Per taxpayer id, the standardised state, city and region of its latest
    registration. Standardising works row by row, so it is applied to the
    chosen rows only; no join back to the whole register."""
    clean = standardize_customers(dedupe_customers(customers), uf_regions).select("customer_id", "state", "city")
    regions = uf_regions.select(F.col("state"), F.col("region"))
    return clean.join(regions, "state", "left").select("customer_id", "state", "city", "region")


def geo_ranking(
    sales: DataFrame,
    customers: DataFrame,
    uf_regions: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    level: str = "state",
    k: int = 10,
) -> DataFrame:
    """Top k cities ('CITY/UF'), states or regions by revenue of their customers."""
    location = {
        "city": F.concat(F.col("city"), F.lit("/"), F.col("state")),
        "state": F.col("state"),
        "region": F.col("region"),
    }[level]
    places = customer_places(customers, uf_regions).select("customer_id", location.alias("location"))
    per = (
        per_customer(window_sales(sales, cutoff))
        .join(places, "customer_id")
        .filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count("*").alias("customers"),
            F.sum("sales").alias("sales"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )
    )
    top = per.orderBy(F.col("revenue").desc(), "location").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), "location"))
    return top.select(
        rank.cast("int").alias("position"),
        "location",
        "customers",
        "sales",
        "revenue",
        r2("revenue", "sales").alias("avg_ticket"),
    )


def journey_funnel(sales: DataFrame, customers: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF) -> DataFrame:
    """Registered, identified in sales, bought in W, bought again, loyal."""
    registered = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    seen = sales.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("seen", F.lit(True))
    bought = per_customer(window_sales(sales, cutoff)).select("customer_id", "sales")
    flags = registered.join(seen, "customer_id", "left").join(bought, "customer_id", "left")
    counts = flags.agg(
        F.count("*").alias("registered"),
        F.count_if(F.col("seen")).alias("identified"),
        F.count_if(F.col("sales") >= 1).alias("bought"),
        F.count_if(F.col("sales") >= 2).alias("bought_again"),
        F.count_if(F.col("sales") >= 5).alias("loyal"),
    )
    stages = ["registered", "identified", "bought", "bought_again", "loyal"]
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(s).alias("customers"), F.col("registered").alias("base"))
                    for i, s in enumerate(stages)
                ]
            )
        ).alias("s")
    ).select("s.stage_order", "s.stage", "s.customers", safe_ratio("s.customers", "s.base").alias("share"))


def audience_list(rfm: DataFrame, customers: DataFrame, segments=("champions", "loyal")) -> DataFrame:
    """Customers of the chosen RFM segments with masked names and clean contacts.

    Only customers whose latest registration says anonymised is exactly
    false are included; a null flag is treated as not cleared for contact.
    """
    register = dedupe_customers(customers).filter(F.col("is_anonymized") == F.lit(False))
    contacts = register.select(
        "customer_id",
        mask_name(F.col("full_name")).alias("masked_name"),
        clean_email(F.col("email")).alias("email"),
        clean_phone(F.col("phone")).alias("phone"),
    )
    chosen = rfm.filter(F.col("segment").isin(*segments))
    return chosen.join(contacts, "customer_id").select(
        "customer_id", "masked_name", "email", "phone", "segment", r2("monetary", "frequency").alias("avg_ticket")
    )
