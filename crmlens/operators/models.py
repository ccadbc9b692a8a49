"""Predictive customer models on Spark MLlib: churn propensity and
behavioural clusters.

Features are per-customer aggregations of sale lines (one shuffle keyed by
customer, like the other per-customer jobs). Model fitting is MLlib's
distributed optimisation over those rows; only the fitted coefficients or
cluster centres, a few numbers, live on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.channels import channel, is_digital, is_store
from crmlens.functions.text import strip_space
from crmlens.operators.base import until, valid_sales, window_sales
from crmlens.operators.customers import dedupe_customers
from crmlens.session import materialize

CHURN_FEATURES = (
    "recency",
    "tenure",
    "log_frequency",
    "log_monetary",
    "purchase_days",
    "mean_gap",
    "recent_sales",
    "channels",
    "store_buyer",
    "digital_buyer",
    "registered",
    "consent",
)


def churn_features(sales: DataFrame, customers: DataFrame, snapshot: dt.date, recent_days: int = 90) -> DataFrame:
    """Per customer with a valid purchase on or before the snapshot: the
    purchase-history and register features seen at that date. Registrations
    made later play no part."""
    lines = until(valid_sales(sales), snapshot).withColumn("channel", channel("sale_type", "wide"))
    recent = F.col("sale_date") > F.lit(snapshot - dt.timedelta(days=recent_days))
    per = lines.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("sale_id").alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.count_distinct("sale_date").alias("purchase_days"),
        F.count_distinct(F.when(recent, F.col("sale_id"))).alias("recent_sales"),
        F.count_distinct("channel").alias("channels"),
        F.bool_or(is_store("sale_type")).alias("store_buyer"),
        F.bool_or(is_digital("sale_type")).alias("digital_buyer"),
    )
    known = customers.where(F.col("signup_date") <= F.lit(snapshot))
    register = dedupe_customers(known).select(
        "customer_id", F.lit(1.0).alias("registered"), F.coalesce(F.col("consent_marketing").cast("double"), F.lit(0.0)).alias("consent")
    )
    tenure = F.datediff(F.lit(snapshot), "first_purchase")
    return per.join(register, "customer_id", "left").select(
        "customer_id",
        "last_purchase",
        "frequency",
        "monetary",
        F.datediff(F.lit(snapshot), "last_purchase").cast("double").alias("recency"),
        tenure.cast("double").alias("tenure"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("log_monetary"),
        F.col("purchase_days").cast("double").alias("purchase_days"),
        (F.datediff("last_purchase", "first_purchase") / F.greatest(F.col("purchase_days") - 1, F.lit(1))).cast("double").alias("mean_gap"),
        F.col("recent_sales").cast("double").alias("recent_sales"),
        F.col("channels").cast("double").alias("channels"),
        F.col("store_buyer").cast("double").alias("store_buyer"),
        F.col("digital_buyer").cast("double").alias("digital_buyer"),
        F.coalesce(F.col("registered"), F.lit(0.0)).alias("registered"),
        F.coalesce(F.col("consent"), F.lit(0.0)).alias("consent"),
    )


def churn_training_set(
    sales: DataFrame,
    customers: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
    churn_days: int = config.DEFAULT_CHURN_DAYS,
) -> DataFrame:
    """Customers still active churn_days before as_of, with their features
    at that date and label 1 when they made no purchase from then to as_of."""
    snapshot = as_of - dt.timedelta(days=churn_days)
    feats = churn_features(sales, customers, snapshot).filter(F.col("recency") < churn_days)
    bought_after = (
        until(valid_sales(sales).filter(F.col("sale_date") > F.lit(snapshot)), as_of)
        .select("customer_id")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    return feats.join(bought_after, "customer_id", "left").withColumn(
        "label", F.when(F.col("returned"), F.lit(0.0)).otherwise(F.lit(1.0))
    ).drop("returned")


def churn_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
        ]
    )


def churn_propensity(
    sales: DataFrame,
    customers: DataFrame,
    as_of: dt.date = config.DEFAULT_AS_OF,
    churn_days: int = config.DEFAULT_CHURN_DAYS,
    risk_days: int = config.DEFAULT_RISK_DAYS,
) -> DataFrame:
    """Probability that each customer not yet churned at as_of makes no
    purchase in the next churn_days.

    The model is trained on the same question asked churn_days earlier,
    where the answer is known, and applied to the features at as_of.
    """
    training = materialize(churn_training_set(sales, customers, as_of, churn_days))
    model = churn_pipeline().fit(training)
    current = churn_features(sales, customers, as_of).filter(F.col("recency") < churn_days)
    scored = model.transform(current)
    p = vector_to_array("probability").getItem(1)
    risk = F.when(p >= 0.6, F.lit("high")).when(p >= 0.3, F.lit("medium")).otherwise(F.lit("low"))
    status = F.when(F.col("recency") >= risk_days, F.lit("at_risk")).otherwise(F.lit("active"))
    return scored.select(
        "customer_id",
        "last_purchase",
        F.col("recency").cast("int").alias("days_since"),
        "frequency",
        F.col("monetary").cast("decimal(28,2)").alias("monetary"),
        status.alias("status"),
        p.alias("churn_probability"),
        risk.alias("risk"),
    )


CLUSTER_FEATURES = ("log_recency", "log_frequency", "log_monetary", "channels", "categories", "digital_share", "promo_share")


def cluster_features(sales: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Per customer of W up to as_of: recency, frequency, value, channel and
    category breadth, digital and discounted shares of revenue."""
    w = until(window_sales(sales, cutoff), as_of).withColumn("channel", channel("sale_type", "wide"))
    per = w.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count_distinct("sale_id").alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.count_distinct("channel").alias("channels"),
        F.count_distinct(F.upper(strip_space(F.col("category")))).alias("categories"),
        F.sum(F.when(is_digital("sale_type"), F.col("amount")).otherwise(F.lit(0))).alias("digital_revenue"),
        F.sum(F.when(F.coalesce(F.col("discount"), F.lit(0)) > 0, F.col("amount")).otherwise(F.lit(0))).alias("promo_revenue"),
    )

    def share(c: str):
        return F.when(F.col("monetary") > 0, F.col(c).cast("double") / F.col("monetary").cast("double")).otherwise(F.lit(0.0))

    return per.select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_purchase").alias("recency"),
        "frequency",
        F.col("monetary").cast("decimal(28,2)").alias("monetary"),
        F.log1p(F.datediff(F.lit(as_of), "last_purchase").cast("double")).alias("log_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("log_monetary"),
        F.col("channels").cast("double").alias("channels"),
        F.col("categories").cast("double").alias("categories"),
        share("digital_revenue").alias("digital_share"),
        share("promo_revenue").alias("promo_share"),
    )


def cluster_pipeline(k: int = 5, seed: int = 42) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, initMode="k-means||", maxIter=50),
        ]
    )


def customer_clusters(
    sales: DataFrame,
    cutoff: dt.date = config.DEFAULT_CUTOFF,
    as_of: dt.date = config.DEFAULT_AS_OF,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Behavioural cluster of every customer of W (k-means on standardised
    recency, frequency, value, breadth and channel-mix features)."""
    feats = materialize(cluster_features(sales, cutoff, as_of))
    model = cluster_pipeline(k, seed).fit(feats)
    out = model.transform(feats).select(
        "customer_id",
        F.col("cluster").cast("int").alias("cluster"),
        "recency",
        "frequency",
        "monetary",
        F.col("channels").cast("long").alias("channels"),
        F.col("categories").cast("long").alias("categories"),
        "digital_share",
        "promo_share",
    )
    return out
