"""Exact k-means on whole numbers. Most vectors keep their cluster from round to
round; bounds on their distances tell which ones without working these out."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.session import materialize

LARGEST = 1 << 27  # so that squared distances fit into 64 bits
ROUNDING = 1e-9
RENEW_SHARE = 0.25


@dataclass(frozen=True)
class Clusters:
    """assigned: the vectors as given, with ``cluster`` and ``distance`` (squared).
    centroids: whole numbers, a row per cluster."""

    assigned: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, vector_col: str, length: int, scale: int = 1024) -> DataFrame:
    """The rows whose vector has ``length`` components, none null or non-finite,
    with ``whole``: each component times the scale, rounded down. Components
    beyond 2^27 are held there."""
    x = F.col(vector_col).cast("array<double>")
    sound = F.coalesce((F.size(x) == length) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))
    held = lambda v: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v * scale))
    return vectors.where(sound).withColumn("whole", F.transform(x, lambda v: F.floor(held(v)).cast("int")))


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centroid, exact."""
    return np.stack([np.square(x - c).sum(axis=1) for c in centroids], axis=1)


def _assign(frame: pd.DataFrame, history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row its cluster under the last centroids of the history, its vector,
    and whether its bounds could not tell.

    A row has the distances to all centroids as they were in the round of its
    last evaluation. Since then a centroid has come closer, or moved away, by
    no more than the length of its total displacement. If the own centroid is
    still the nearest for certain, nothing is worked out; else all distances.
    """
    x = np.array(frame["whole"].tolist(), np.int64).reshape(len(frame), -1)
    cluster, known = frame["cluster"].to_numpy().copy(), np.array(frame["far"].tolist()).reshape(len(frame), -1)
    moved = np.sqrt(np.square(history - history[-1]).sum(axis=2, dtype=float))[frame["round"].to_numpy()]
    rows = np.arange(len(frame))
    nearest_others = known - moved
    nearest_others[rows, cluster] = np.inf
    own = (known + moved)[rows, cluster]
    unsure = ~(own * (1 + ROUNDING) + ROUNDING < nearest_others.min(axis=1) * (1 - ROUNDING))
    cluster[unsure] = _distances(x[unsure], history[-1]).argmin(axis=1)
    return cluster, x, unsure


def _moves(history: np.ndarray):
    """What changes in the clusters' sums and counts against the stored clusters,
    and how many rows the bounds could not tell, a row per task and cluster."""
    k, size = history.shape[1:]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts, unsure = np.zeros((k, size), np.int64), np.zeros(k, np.int64), 0
        for frame in frames:
            after, x, open_rows = _assign(frame, history)
            before = frame["cluster"].to_numpy()
            moved = after != before
            for clusters, sign in ((after, 1), (before, -1)):
                np.add.at(sums, clusters[moved], sign * x[moved])
                np.add.at(counts, clusters[moved], sign)
            unsure += int(open_rows.sum())
        yield pd.DataFrame({"cluster": np.arange(k), "n": counts, "unsure": [unsure] + [0] * (k - 1), "sums": list(sums)})

    return compare


def _evaluated(history: np.ndarray):
    """Stores new distances, and the cluster, of rows whose bounds can't tell."""

    def renew(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cluster, x, unsure = _assign(frame, history)
            far = np.array(frame["far"].tolist()).reshape(len(frame), -1)
            far[unsure] = np.sqrt(_distances(x[unsure], history[-1]).astype(float))
            newest = np.where(unsure, len(history) - 1, frame["round"])
            yield frame.assign(cluster=cluster, far=list(far), round=newest.astype(np.int32))

    return renew


def _finished(history: np.ndarray):
    """The clusters under the last centroids, with exact squared distances."""

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cluster, x, _ = _assign(frame, history)
            distance = np.square(x - history[-1][cluster]).sum(axis=1)
            yield frame.drop(columns=["whole", "far", "round"]).assign(cluster=cluster, distance=distance)

    return finish


def _totals(table: DataFrame, size: int, *others: str) -> dict[int, tuple]:
    """Per cluster the exact sums of ``sums`` and of further columns."""
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]
    rows = table.groupBy("cluster").agg(*[F.sum(c) for c in others], *exact).collect()
    return {r[0]: (*r[1 : len(others) + 1], np.array([int(v) for v in r[len(others) + 1 :]], object)) for r in rows}


def cluster_vectors(vectors: DataFrame, start_order: Column, k: int, rounds: int, whole_col: str = "whole") -> Clusters:
    """k-means of vectors of whole numbers, all of one length (see
    ``whole_vectors``), exact and the same on every run.

    The first k vectors in ``start_order`` are the first centroids. Each round
    assigns every vector to the nearest centroid (the first one of equal ones)
    and moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays. At the end all vectors are assigned once more. Fewer
    than k vectors make as many clusters; an empty table makes none.

    A round reads the stored vectors, works out distances only where their
    bounds can't tell, and adds up the vectors that changed clusters. When more
    than a quarter need it, their distances are stored anew. Tasks get the
    centroids of all rounds, k vectors each. Columns named ``cluster``,
    ``distance``, ``far`` or ``round`` are replaced.
    """
    new = ("cluster", "distance", "far", "round")
    table = vectors.drop(*new).withColumnRenamed(whole_col, "whole")
    first = [r["whole"] for r in table.orderBy(start_order, "whole").limit(k).select("whole").collect()]
    if not first:
        empty = table.drop("whole").withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")})
        return Clusters(empty.limit(0), np.zeros((0, 0), np.int64))
    centroids = np.array(first, np.int64)
    history, size, k = centroids[None], centroids.shape[1], len(first)

    unknown = {"cluster": F.lit(0), "far": F.array_repeat(F.lit(0.0), k), "round": F.lit(0)}
    unseen = table.withColumns(unknown)
    state = materialize(unseen.mapInPandas(_evaluated(history), unseen.schema))
    whole = state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("whole")[i]) for i in range(size)]).alias("sums"))
    held = _totals(whole, size, "n")
    rows = sum(n for n, _ in held.values())
    stored = {c: held.get(c, (0, np.zeros(size, object))) for c in range(k)}
    totals = stored
    for _ in range(rounds):
        means = [(sums // n).astype(np.int64) if n else history[-1][c] for c, (n, sums) in totals.items()]
        if np.array_equal(means, history[-1]):
            break
        history = np.concatenate([history, np.array(means)[None]])
        changes = _totals(state.mapInPandas(_moves(history), "cluster int, n long, unsure long, sums array<long>"), size, "n", "unsure")
        totals = {c: (n + changes[c][0], sums + changes[c][2]) if c in changes else (n, sums) for c, (n, sums) in stored.items()}
        if sum(c[1] for c in changes.values()) > RENEW_SHARE * rows:
            state, stored = materialize(state.mapInPandas(_evaluated(history), state.schema)), totals
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema if f.name not in ("whole", "far", "round"))
    return Clusters(state.mapInPandas(_finished(history), f"{kept}, distance long"), history[-1])
