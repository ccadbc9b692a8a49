"""Churn propensity and customer clusters: held-out accuracy for the churn
model, and a brute-force nearest-centre check for the clusters."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.sql import functions as F

from crmlens import config
from crmlens.operators import models
from crmlens.sources.tables import load_table


def test_churn_model_beats_chance_on_held_out_customers(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    register = load_table(spark, sf001, "customer_records")
    data = models.churn_training_set(sales, register)
    held_out = F.abs(F.xxhash64("customer_id")) % 4 == 0
    train, test = data.filter(~held_out), data.filter(held_out)
    model = models.churn_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    assert auc > 0.7, auc


def test_churn_labels_look_forward_only(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    register = load_table(spark, sf001, "customer_records")
    snapshot = config.DEFAULT_AS_OF - dt.timedelta(days=config.DEFAULT_CHURN_DAYS)
    data = models.churn_training_set(sales, register)
    assert data.filter(F.col("last_purchase") > F.lit(snapshot)).count() == 0
    assert data.select("label").distinct().count() == 2


def test_churn_scores(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    register = load_table(spark, sf001, "customer_records")
    scores = models.churn_propensity(sales, register)
    rows = scores.collect()
    assert rows and all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert all(r.days_since < config.DEFAULT_CHURN_DAYS for r in rows)
    assert len({r.customer_id for r in rows}) == len(rows)


def test_clusters_assign_nearest_centre(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    feats = models.cluster_features(sales)
    model = models.cluster_pipeline(k=5).fit(feats)
    assigned = model.transform(feats)
    centres = np.array(model.stages[-1].clusterCenters())
    for row in assigned.select("features", "cluster").collect():
        x = row.features.toArray()
        nearest = int(np.argmin(((centres - x) ** 2).sum(axis=1)))
        assert nearest == row.cluster
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(assigned)
    assert silhouette > 0.1, silhouette


def test_every_customer_clustered_once(spark, sf001):
    sales = load_table(spark, sf001, "sale_records")
    clusters = models.customer_clusters(sales)
    n = clusters.count()
    assert n == clusters.select("customer_id").distinct().count() == models.cluster_features(sales).count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(5))
