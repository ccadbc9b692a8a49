"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most_rows`` labelled documents.

    The documents are chosen by the hash of their ids among all labels that
    are not null, so every run and every label has the same chance. The chosen
    labels are few and go to the documents' tasks; no text is moved.
    """
    known = labels.where(f"doc_id is not null and {label_col} is not null").select("doc_id", F.col(label_col).cast("int").alias("_label"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("_label").alias("label"))
