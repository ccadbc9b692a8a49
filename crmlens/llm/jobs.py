"""Jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm.bpe import encode_documents, read_tokenizer
from crmlens.llm.clustering import cluster_vectors, whole_vectors
from crmlens.llm.language import fit_languages, languages
from crmlens.llm.manifest import folded_root, merkle_manifest, row_digest, siblings
from crmlens.llm.mixing import mix_plan
from crmlens.llm.ngram_join import ngram_classes
from crmlens.llm.quality import fit_quality, quality_scores
from crmlens.llm.tables import read
from crmlens.llm.toxicity import fit_toxicity, toxicity
from crmlens.llm.url_filter import Rule, judge_urls
from crmlens.llm.vectors import vector_classes
from crmlens.llm.warc import archive_pages
from crmlens.session import materialize

GOOD_QUALITY = 0.3
TOXIC = 0.5
URL_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size in words, its source's size and target, and the
    words that the mix takes of it, repeats counted."""
    plan = mix_plan(read(spark, folder, "documents"))
    taken = F.col("mix.copies") * F.col("mix.size")
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages without repeated payloads and reports each record as
    read back from the archive files."""
    records = archive_pages(read(spark, folder, "pages"))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its class of near duplicates (five-word n-grams, Jaccard
    similarity of 0.8 or more) and the number of documents it is linked with."""
    return ngram_classes(read(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of the token ids and of
    the text decoded from them."""
    content = read_tokenizer(tokenizer or tokenizer_file())
    docs = encode_documents(read(spark, folder, "documents").select("doc_id", "text"), content, decoded_col="decoded")
    return docs.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding vector its links and group of near duplicates within its label."""
    return vector_classes(read(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability of each toxicity category and whether it
    counts as toxic."""
    docs = read(spark, folder, "documents")
    model = fit_toxicity(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("chances"))
    return scored.select("doc_id", "chances.*", (F.col("chances.toxic") >= TOXIC).alias("is_toxic"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page its URL's host and path, the rule that fits and the verdict."""
    judged = judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_chance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its quality score. A fifth of the documents, told by a hash
    of the id, is held out: the classifier never learns from their labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its leaf in the manifest of all documents, a tree for each
    language, and a check of a copy against the root. The copy of every seventh
    document, told by a hash of its id, has been tampered with: its character
    count is one too high."""
    docs = read(spark, folder, "documents")
    named = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in named])
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    checked = docs.select(*named, F.when(altered, tampered).alias("copy"))
    found = merkle_manifest(checked, named, tree_col="lang", order_col="doc_id", keep=["doc_id", "copy"])
    folded = folded_root(F.coalesce("copy", "leaf"), F.col("path"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding vector its cluster of eight and squared distance from the
    centroid, with the sums of these over the cluster and over all vectors."""
    kept = whole_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", length=64).drop("embedding")
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(kept, start, k=8, rounds=10)
    assigned = materialize(found.assigned)
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (c, sums.get(c, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for c, centroid in enumerate(found.centroids.tolist())
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its language, told from the text alone. A quarter of the
    documents, told by a hash of the id, is held out: nothing is learnt from them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
