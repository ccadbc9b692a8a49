"""The training corpus from raw documents: good ones, without toxic ones and
near duplicates, mixed by source and encoded as tokens.

Every stage takes (spark, docs, folder of the tables) and returns the
documents it keeps, in the columns they came in; the last one returns tokens.
Stages decide row by row or by doc_id, so rows that repeat a doc_id share
their fate, and rows with a null doc_id are never near duplicates. An empty
table stays empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.bpe import encode_documents, read_tokenizer
from crmlens.llm.jobs import GOOD_QUALITY, TOXIC, tokenizer_file
from crmlens.llm.mixing import mix
from crmlens.llm.ngram_join import ngram_classes
from crmlens.llm.quality import fit_quality, quality_scores
from crmlens.llm.tables import read
from crmlens.llm.toxicity import fit_toxicity, toxicity
from crmlens.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = fit_quality(docs, read(spark, folder, "labels"))
    return docs.where(quality_scores(F.col("text"), model) >= GOOD_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the toxicity classifiers reject."""
    model = fit_toxicity(docs, read(spark, folder, "labels"))
    return docs.where(toxicity(F.col("text"), model).toxic < TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keeps the document with the smallest id."""
    others = ngram_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or thins out the documents of each source towards its share."""
    return mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs, read_tokenizer(tokenizer_file())).select("doc_id", "source", "n_tokens", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the folder's documents. Each stage's result is
    written to a new folder below the session's work folder and read again."""
    docs = read(spark, folder, "documents")
    place = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
