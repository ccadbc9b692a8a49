"""Similarity join of documents on the Jaccard similarity of their word
n-grams, by MinHash banding with exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.groups import LINKS_SCHEMA, Links, runs, spread_over_cells
from crmlens.operators.components import connected_components, join_figures
from crmlens.session import materialize

WORDS_AT_ONCE = 50_000
CELL_DOCUMENTS = 1_000
CELL_BYTES = 16_000_000
_POSITIONS = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def bands_for(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows per band): the most rows, and so the fewest needless
    candidates, with which a pair at the threshold still shares a band with
    probability ``recall`` using at most ``most_hashes`` hashes."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        shared = threshold**rows
        bands = 1 if shared >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-shared))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS = np.cumprod(np.full(_POSITIONS, _FACTOR, np.uint64))


def _word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, from its UTF-8 bytes."""
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.append(np.flatnonzero(raw == 32), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(raw)) - np.repeat(starts, np.append(starts[1:], len(raw)) - starts)
    value = (raw.astype(np.uint64) + np.uint64(1)) * _POWERS[place % _POSITIONS]
    if len(raw) > _POSITIONS:
        value *= (2 * (place // _POSITIONS) + 1).astype(np.uint64)
    value[ends[:-1]] = 0
    return _mix(np.add.reduceat(value, starts))


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """The set of a text's word n-grams as sorted 64-bit hashes.

    Words are what white space separates. A text of fewer than n words has
    one n-gram, all its words; one without words has none.
    """
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.concatenate([_word_hashes(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)])
    n = min(n, len(words))
    last = len(hashed) - n + 1
    total = np.full(last, n, np.uint64)
    for i in range(n):
        total = total * _FACTOR + hashed[i : last + i]
    return np.unique(_mix(total))


def _band_hashes(grams: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of the MinHash signature; the band's number is part of it."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 2048):
        np.minimum(lowest, (factors[:, None] * grams[None, i : i + 2048]).min(axis=1), out=lowest)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for column in lowest.reshape(bands, -1).T:
        total = _mix(total * _FACTOR + column)
    return total.view(np.int64)


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """id, text_hash, set_hash and set_size (equal for equal n-gram sets), bytes, and a
    hash per band; a document without words has size 0 and no bands."""
    factors = np.random.default_rng(7).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for key, text, text_hash in zip(frame["id"], frame["text"], frame["text_hash"]):
                grams = ngram_hashes(text, n)
                digest = int(_mix(grams * _FACTOR).sum(dtype=np.uint64).view(np.int64))
                hashes = _band_hashes(grams, factors, bands) if len(grams) else np.empty(0, np.int64)
                found.append((key, text_hash, digest, len(grams), len(text or ""), hashes))
            yield pd.DataFrame(found, columns=["id", "text_hash", "set_hash", "set_size", "bytes", "bands"])

    return docs.mapInPandas(
        sign, "id long, text_hash long, set_hash long, set_size long, bytes long, bands array<long>"
    )


def _verify(n: int, threshold: float):
    """Compares the documents of a cell on their full n-gram sets.

    Two documents may share several buckets; they are compared in the
    smallest of these alone, so that each link counts once.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for cell in runs(frames, ["bucket", "low", "high"]):
            found = _cell_links(cell, n, threshold)
            if found is not None:
                held.append(found)
                rows += len(found)
            if rows > 10_000:
                yield pd.concat(held, ignore_index=True)
                held, rows = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return compare


def _cell_links(cell: pd.DataFrame, n: int, threshold: float) -> pd.DataFrame | None:
    cell = cell[~cell["set_hash"].duplicated()]
    if len(cell) < 2:
        return None
    bucket, low, high = (cell[c].iat[0] for c in ("bucket", "low", "high"))
    sets, part = cell["set_hash"].to_numpy(), cell["part"].to_numpy()
    earlier = [b[b < bucket] for b in cell["buckets"]]
    shared = None
    if any(map(len, earlier)):
        names, place = np.unique(np.concatenate(earlier), return_inverse=True)
        shared = np.zeros((len(cell), len(names)), np.float32)
        shared[np.repeat(np.arange(len(cell)), [len(b) for b in earlier]), place] = 1
    grams = [ngram_hashes(text, n) for text in cell["text"]]
    sizes = np.array([len(g) for g in grams])
    names, codes = np.unique(np.concatenate(grams), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(names), np.int64)
    links = Links(sets, cell["copies"].to_numpy())
    for i in range(len(cell) - 1):
        wanted = np.ones(len(cell) - i - 1, bool) if low == high else part[i + 1 :] != part[i]
        # a similarity of t needs sizes within the factor t
        wanted &= np.minimum(sizes[i], sizes[i + 1 :]) >= threshold * np.maximum(sizes[i], sizes[i + 1 :]) - 1e-9
        if shared is not None:
            wanted &= shared[i + 1 :] @ shared[i] == 0
        others = np.flatnonzero(wanted) + i + 1
        if not len(others):
            continue
        marked[codes[i]] = 1
        common = np.add.reduceat(marked[np.concatenate([codes[j] for j in others])], np.append(0, np.cumsum(sizes[others])[:-1]))
        marked[codes[i]] = 0
        links.add(i, others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9])
    return links.frame()


def ngram_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Near-duplicate classes: one row per document with ``id_col``,
    ``class_id`` (the smallest id that its links reach, itself included) and
    ``n_links`` (the number of other documents whose word n-grams have a
    Jaccard similarity of at least ``threshold`` with its own).

    Documents with equal n-gram sets stand together as one from the start, so
    a group of copies, however large, costs one comparison. The others are
    dealt out by the hashes of their MinHash bands, whose number and size
    follow from ``recall``, the chance that a pair right at the threshold is
    found. Texts go only to the buckets that hold several documents, once for
    buckets with the same members, and large buckets are cut into cells.

    A null or empty text and one of white space only have no n-grams: they
    link with nothing. Ids are integers; a null id forms a class of its own
    with a null ``class_id``. Rows that repeat an id give repeated rows, each
    judged by its own text. Other columns are ignored. An empty table gives no rows.
    """
    bands, rows = bands_for(threshold, recall)
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    docs = every.where("id is not null")
    signed = materialize(_signatures(docs, n, bands, rows))
    firsts = materialize(
        signed.where("set_size > 0")
        .groupBy("set_hash", "set_size")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"), F.max("bytes").alias("bytes"))
    )
    banded = signed.select("id", "text_hash", "set_hash", "bands").join(
        firsts.select("id", "set_hash", "copies", "bytes"), ["id", "set_hash"]
    ).dropDuplicates(["set_hash"])
    placed = banded.select("set_hash", "id", "text_hash", "copies", "bytes", F.explode("bands").alias("bucket"))
    filled = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.sum("bytes").alias("bytes"), F.min("set_hash").alias("first"), F.bit_xor(F.xxhash64("set_hash")).alias("names"))
        .where("members > 1")
        .groupBy("members", "first", "names", "bytes")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.ceil(F.greatest(F.col("members") / CELL_DOCUMENTS, F.col("bytes") / CELL_BYTES, F.lit(1.0))).alias("parts"),
        )
    )
    where = placed.drop("bytes").join(filled, "bucket").groupBy("set_hash", "id", "text_hash", "copies").agg(
        F.collect_list(F.struct("bucket", "parts")).alias("places")
    )
    candidates = (
        docs.join(where, ["id", "text_hash"])
        .select("set_hash", "text", "copies", F.col("places.bucket").alias("buckets"), F.explode("places").alias("place"))
        .select("set_hash", "text", "copies", "buckets", "place.*")
    )
    cells = spread_over_cells(candidates, "bucket", "set_hash", F.col("parts"))
    links = materialize(cells.mapInPandas(_verify(n, threshold), LINKS_SCHEMA))
    classes = materialize(connected_components(links, "node", "joined").withColumnRenamed("node", "set_hash"))
    lowest = classes.join(firsts, "set_hash").groupBy("component").agg(F.min("id").alias("lowest"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        firsts.join(join_figures(classes, lowest, "component"), "set_hash", "left")
        .join(counts.withColumnRenamed("node", "set_hash"), "set_hash", "left")
        .select(
            "set_hash",
            "set_size",
            F.coalesce("lowest", "id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    alone = signed.where("set_size = 0").select("id").unionByName(every.where("id is null").select("id"))
    return (
        signed.select("id", "set_hash", "set_size")
        .join(found, ["set_hash", "set_size"])
        .select("id", "class_id", "n_links")
        .unionByName(alone.select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
        .withColumnRenamed("id", id_col)
    )
