"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node
    that its links reach.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, below the smallest neighbour. Each
    round is written to the checkpoint folder. Loops and repeated links are
    harmless; rows with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = materialize(_hang_smaller(_hang_larger(edges)))
        after = _state(edges)
        if after == state:
            break
        state = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def join_figures(rows: DataFrame, figures: DataFrame, *keys: str) -> DataFrame:
    """Joins rows with a table that has one row per key.

    One key may hold most of the rows. Joining on a hash of the keys as well
    makes Spark deal out both sides for this join alone, so that adaptive
    execution can split that key's rows.
    """
    spread = F.hash(*keys)
    return rows.withColumn("_spread", spread).join(figures.withColumn("_spread", spread), [*keys, "_spread"]).drop("_spread")


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Adds m, the smallest neighbour of u."""
    return join_figures(pairs, pairs.groupBy("u").agg(F.min("v").alias("m")), "u")


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        _with_smallest(both)
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    found = _with_smallest(edges)
    lower = found.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return found.select("u", F.col("m").alias("v")).unionByName(lower).distinct()
