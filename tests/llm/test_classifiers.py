"""Classifiers: held-out accuracy and odd input."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crmlens.llm.boosting import fit_trees
from crmlens.llm.jobs import URL_RULES, document_quality
from crmlens.llm.quality import fit_quality, quality_scores, statistics
from crmlens.llm.tables import read
from crmlens.llm.toxicity import chain, fit_chain, fit_linear, fit_toxicity, toxicity
from crmlens.llm.url_filter import fit_urls, judge_urls


def test_trees_learn_and_predict():
    draw = np.random.default_rng(1)
    x = draw.random((4_000, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit_trees(x[:3_000], y[:3_000])
    assert ((model.scores(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.97
    assert fit_trees(x[:0], y[:0]).scores(x[:2]) == pytest.approx([0.5, 0.5])
    assert (fit_trees(x[:9], np.ones(9)).scores(x[:2]) > 0.9).all()


@pytest.fixture(scope="module")
def corpus():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def test_quality_of_held_out_documents(spark, corpus):
    rows = document_quality(spark, corpus).where("held_out").join(read(spark, corpus, "labels"), "doc_id").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    assert len(bad) > 50 and np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_toxicity_of_held_out_documents(spark, corpus):
    docs, labels = read(spark, corpus, "documents"), read(spark, corpus, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    # junk texts have lost the words for which they were labelled
    rows = docs.join(labels.where(held_out).where("quality = 1"), "doc_id").select("toxic", (toxicity(F.col("text"), model).toxic >= 0.5).alias("found")).collect()
    caught = [r["found"] for r in rows if r["toxic"] == 1]
    assert len(caught) > 50 and np.mean(caught) > 0.97
    assert np.mean([r["found"] for r in rows if r["toxic"] == 0]) < 0.01


def test_chain_matches_plain_python():
    draw = np.random.default_rng(6)
    x = draw.integers(0, 2, (400, 6)).astype(float)
    fold = np.arange(400) % 4
    labels = np.column_stack([x[:, 0] * x[:, 1], x[:, 0] * x[:, 1] + x[:, 2] > 0]).astype(float)
    other = [x[:, ::-1].copy() for _ in range(4)]  # folds may have chosen other terms
    first, second = fit_chain(x, labels, fold, other)

    chance = lambda row, w: 1 / (1 + np.exp(-(sum(a * b for a, b in zip(row, w)) + w[-1])))
    assert first == pytest.approx(fit_linear(x, labels[:, 0]))
    unseen = np.zeros(400)
    for k in range(4):
        w = fit_linear(other[k][fold != k], labels[fold != k, 0])
        unseen[fold == k] = [chance(row, w) for row in other[k][fold == k]]
    assert second == pytest.approx(fit_linear(np.column_stack([x, unseen]), labels[:, 1]))
    for row, found in zip(x[:20], chain(x[:20], [first, second])):
        early = chance(row, first)
        assert found == pytest.approx([early, chance([*row, early], second)])
    assert abs(second[6]) > 0.5  # the last decision rests on the earlier one


def test_odd_texts_and_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (3, " \n "), (4, "fine words here"), (4, "fine words here"), (5, "vile " * 60_000)])
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, 0), (5, 0, 1), (77, 1, 1), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        quality, harm = fit_quality(docs, some), fit_toxicity(docs, some)
        found = docs.select(quality_scores(F.col("text"), quality).alias("q"), toxicity(F.col("text"), harm).toxic.alias("t")).collect()
        assert len(found) == 6 and all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in found)
        assert found[0] == found[1] == found[2] and found[3] == found[4]
        assert docs.limit(0).select(quality_scores(F.col("text"), quality), toxicity(F.col("text"), harm)).collect() == []
    assert statistics(None) == statistics(" ") and len(statistics("a\n\nb")) == len(statistics(""))


def test_short_words_can_be_toxic(spark, documents):
    # texts and the toxic word "zog" are made up for this test
    docs = documents([(i, f"some plain words {'zog' if i % 2 else 'and'} number {i}") for i in range(80)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    found = docs.where("doc_id >= 60").select("doc_id", toxicity(F.col("text"), model).toxic.alias("t")).collect()
    assert all((r["t"] >= 0.5) == r["doc_id"] % 2 for r in found)


def test_repeated_urls_leave_room_for_others(spark):
    urls = spark.createDataFrame([(f"http://a.com/{('good', 'bad')[i % 2]}/{i}", i % 2) for i in range(60)], "url string, blocked int")
    first = urls.orderBy(F.xxhash64("url")).limit(1)
    often = first.crossJoin(spark.range(200)).select("url", "blocked")
    assert {"/good", "/bad"} <= set(fit_urls(urls.unionByName(often), most_rows=50).parts)


def test_url_rules_and_verdicts(spark):
    urls = {
        "https://A.Example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12?x=/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "x http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.com/de/#a": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com/fr/://c": ("b.com", "/fr/://c", "com/fr/", "allow"),
        "http://ÀB.org?q": ("Àb.org", "", None, None),
        "http://b.com": ("b.com", "", None, None),
        "no scheme/com/de/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
        "a\nb://h.org/\nx?": ("h.org", "/\nx", "org/", "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").withColumn("host", F.lit(1))
    for row, (host, path, rule, verdict) in zip(sorted(judge_urls(pages, URL_RULES).collect()), urls.values()):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert judge_urls(pages.limit(0), URL_RULES).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


def test_learnt_verdicts_follow_the_rules(spark, corpus):
    judged = judge_urls(read(spark, corpus, "pages"), URL_RULES).where("rule is not null").collect()
    right = [(r["blocked_chance"] >= 0.5) == (r["verdict"] == "block") for r in judged]
    assert np.mean(right) > 0.9
