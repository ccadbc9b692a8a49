"""Near-duplicate search among embedding vectors by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlens.llm.groups import LINKS_SCHEMA, Links, runs, spread_over_cells
from crmlens.llm.tables import broadcast_if_small
from crmlens.operators.components import connected_components
from crmlens.session import materialize

BITS = 60
CELL_VECTORS = 2_000
ROWS_AT_ONCE = 20_000


def passes_for(shared: Column, threshold: float, recall: float) -> Column:
    """Sorted passes after which a pair at the threshold has been in one window
    with probability ``recall``, where windows hold all vectors that share more
    than ``shared`` leading hashes: each hash of such a pair is equal with
    probability 1 - angle / pi."""
    once = F.pow(F.lit(1 - math.acos(threshold) / math.pi), shared + 1)
    return F.greatest(F.lit(1), F.ceil(math.log(1 - recall) / F.log1p(-once)))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _sort_keys(first: int):
    """Per vector and pass, from the given one to the last of its label, its
    random hashes (the signs of projections on random directions) concatenated
    into one number, the first one leading."""

    def hash_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (size, last), rows in frame.groupby(["size", "passes"]):
                unit = _unit(rows["vector"])
                for p in range(first, last + 1):
                    directions = np.random.default_rng([p, size]).standard_normal((size, BITS))
                    order = (unit @ directions > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    yield rows.drop(columns="passes").assign(turn=p, order=order)

    return hash_vectors


def _sorted_passes(vectors: DataFrame, first: int, rows: int) -> DataFrame:
    """The vectors in the order of each pass; ``rows`` is how many that makes.
    Windows end with a partition, so small tables get few of them."""
    most = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        vectors.select("id", "label", "size", "vector", "passes")
        .mapInPandas(_sort_keys(first), f"id long, label string, size int, vector {dict(vectors.dtypes)['vector']}, turn int, order long")
        .repartitionByRange(max(1, min(most, math.ceil(rows / ROWS_AT_ONCE))), "turn", "label", "size", "order", "id")
        .sortWithinPartitions("turn", "label", "size", "order", "id")
    )


def _shared_hashes(window: int, threshold: float):
    """Counts, per label, how many leading hashes vectors share with the first
    one beyond their window. Those that are near duplicates of it don't count:
    their window is full of links."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(_blocks(frames, window), ["label", "size", "block"]):
            unit, order = _unit(run["vector"]), run["order"].to_numpy()
            apart = np.einsum("ij,ij->i", unit[:-window], unit[window:]) < threshold
            differing = (order[:-window] ^ order[window:])[apart]
            shared, vectors = np.unique(BITS - np.frexp(differing.astype(float))[1], return_counts=True)
            yield pd.DataFrame({"label": run["label"].iat[0], "size": run["size"].iat[0], "shared": shared, "vectors": vectors})

    return measure


def _neighbours(window: int, threshold: float):
    """Links each vector with the next ``window`` ones in the sorted order."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(_blocks(frames, window), ["turn", "label", "size", "block"]):
            unit, ids = _unit(run["vector"]), run["id"].to_numpy()
            links = Links(ids, np.ones(len(ids), np.int64))
            for i in range(len(ids) - 1):
                links.add(i, i + 1 + np.flatnonzero(unit[i + 1 : i + 1 + window] @ unit[i] >= threshold))
            yield links.frame()

    return compare


def _blocks(frames: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Numbers the rows' blocks; each block begins with the last ``window``
    rows of the one before, so that windows reach across."""
    tail = None
    for number, frame in enumerate(f for f in frames if len(f)):
        whole = frame if tail is None else pd.concat([tail, frame], ignore_index=True)
        tail = frame.tail(window)
        yield whole.assign(block=number)


def _within_cells(threshold: float):
    """Links all near duplicates of a cell."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in runs(frames, ["together", "low", "high"]):
            part, unit = cell["part"].to_numpy(), _unit(cell["vector"])
            close = np.triu(unit @ unit.T >= threshold, 1)
            if cell["low"].iat[0] != cell["high"].iat[0]:
                close &= part[:, None] != part
            links = Links(cell["id"].to_numpy(), cell["copies"].to_numpy())
            for i in np.flatnonzero(close.any(axis=1)):
                links.add(i, np.flatnonzero(close[i]))
            yield links.frame()

    return compare


def _with_passes(single: DataFrame, threshold: float, window: int, recall: float) -> DataFrame:
    """Adds ``passes``, how many sorted passes each label takes.

    That depends on how close together its vectors lie, which is measured in a
    pass of its own over all vectors. A label without a crowd, one whose
    vectors all fit into a window included, takes a single pass.
    """
    trial = _sorted_passes(single.withColumn("passes", F.lit(0)), 0, single.count())
    measured = trial.mapInPandas(_shared_hashes(window, threshold), "label string, size int, shared int, vectors long")
    # a crowd too large for a window shows in more vectors than a window holds
    deeper = F.sum("vectors").over(Window.partitionBy("label", "size").orderBy(F.desc("shared")))
    crowded = (
        measured.groupBy("label", "size", "shared").agg(F.sum("vectors").alias("vectors"))
        .withColumn("deeper", deeper).where(F.col("deeper") > window)
        .groupBy("label", "size").agg(passes_for(F.max("shared"), threshold, recall).cast("int").alias("passes"))
    )
    planned = single.join(broadcast_if_small(materialize(crowded)), ["label", "size"], "left")
    return planned.withColumn("passes", F.coalesce("passes", F.lit(1)))


def _groups_by_passes(vectors: DataFrame, threshold: float, window: int) -> DataFrame:
    """The vectors that sorted passes link with others, with the group that they
    form (``together``) and the number of parts to cut it into."""
    rows = vectors.agg(F.sum("passes")).first()[0] or 0
    near = materialize(_sorted_passes(vectors, 1, rows).mapInPandas(_neighbours(window, threshold), LINKS_SCHEMA))
    components = materialize(connected_components(near, "node", "joined")).withColumn("h", F.hash("component"))
    sizes = components.groupBy("component", "h").agg(F.ceil(F.count("*") / CELL_VECTORS).alias("parts"))
    return (
        components.join(sizes, ["component", "h"])
        .withColumnRenamed("node", "id")
        .join(vectors, "id")
        .select("id", F.col("component").cast("string").alias("together"), "parts", "copies", "vector")
    )


def vector_classes(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    window: int = 64,
    recall: float = 0.999,
) -> DataFrame:
    """Groups of nearly equal vectors within each label: one row per vector
    with ``id_col``, ``n_links`` (other vectors at a cosine of at least
    ``threshold``), ``component_id`` (the smallest id that links reach, itself
    included) and ``kept`` (whether that is its own id).

    Each sorted pass puts the vectors of a label in the order of their
    concatenated random hashes and compares every vector with its next
    ``window`` neighbours; there are as many passes as it takes to find a pair
    at the threshold with probability ``recall`` where the label's vectors lie
    closest together. The verified
    pairs of all passes are joined into groups, and within each group all pairs
    are then compared, so that ``n_links`` also counts pairs that no window
    held. Equal vectors stand together as one from the start.

    Vectors that are null, empty, zero or hold null or non-finite components,
    and those whose label is null, link with nothing; so do vectors of
    different lengths. A null id gives a row with null ``component_id`` and
    ``kept``. Repeated rows link with each other; rows that share an id but not
    the vector share their links. Other columns are ignored.
    """
    kind = dict(vectors.dtypes)[vector_col]
    kind = kind if kind == "array<float>" else "array<double>"
    every = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(kind).alias("vector"),
        F.col(label_col).cast("string").alias("label"),
    )
    sound = F.expr(
        "id is not null and label is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    )
    keyed = every.where(F.coalesce(sound, F.lit(False))).select(
        "*", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")
    )
    firsts = materialize(
        keyed.groupBy("label", "h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    )
    single = firsts.select("id", "copies", "label", F.size("vector").alias("size"), "vector")
    members = _groups_by_passes(_with_passes(single, threshold, window, recall), threshold, window)
    cells = spread_over_cells(members, "together", "id", F.col("parts"))
    links = materialize(cells.mapInPandas(_within_cells(threshold), LINKS_SCHEMA))
    components = connected_components(links, "node", "joined")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        firsts.join(components.withColumnRenamed("node", "id"), "id", "left")
        .join(counts.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "h1",
            "h2",
            F.coalesce("component", "id").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    linked = keyed.drop("vector").join(found, ["label", "h1", "h2"]).select("id", "n_links", "component_id")
    alone = every.where(~F.coalesce(sound, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    return (
        linked.unionByName(alone)
        .withColumn("kept", F.col("id") == F.col("component_id"))
        .withColumnRenamed("id", id_col)
    )
