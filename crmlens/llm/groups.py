"""Grouped work in bounded memory: consecutive groups of sorted rows, and the
splitting of large groups into cells that together hold every pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Each run of consecutive rows with equal keys, as one frame.

    The rows must arrive sorted by the keys; a run may span several frames.
    The keys must not be null.
    """
    held: list[pd.DataFrame] = []
    last = None
    for frame in frames:
        if frame.empty:
            continue
        columns = [frame[k].to_numpy() for k in keys]
        change = np.zeros(len(frame), bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change), len(frame)]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held.append(frame.iloc[a:b])
            last = key
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)


def spread_over_cells(members: DataFrame, key: str, member: str, parts: Column) -> DataFrame:
    """Deals each group's members to cells so that any two members of a group
    meet in exactly one cell.

    ``parts`` is the number of parts a group is cut into (the same for all
    its rows). Every member goes to one part by its hash, and every pair of
    parts, equal ones included, is a cell, so a member is copied ``parts``
    times and a cell holds two parts at most. Adds the columns ``part``,
    ``low`` and ``high`` (the cell) and deals the rows out by group and cell,
    sorted so that ``runs`` finds the cells.
    """
    placed = members.withColumn("parts", parts.cast("int")).withColumn(
        "part", F.pmod(F.xxhash64(F.col(member)), F.col("parts")).cast("int")
    )
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = dealt.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    ).drop("other", "parts")
    return cells.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


class Links:
    """Links found among the members of one cell: their weight per member and
    the smallest id that each member is joined to."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.counts = np.zeros(len(ids), np.int64)
        self.root = np.arange(len(ids))

    def add(self, i: int, others: np.ndarray) -> None:
        """Links member i with the members at the given positions."""
        if not len(others):
            return
        self.counts[i] += self.weights[others].sum()
        self.counts[others] += self.weights[i]
        roots = np.unique(np.append(self.root[others], self.root[i]))
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[np.argmin(self.ids[roots])]

    def frame(self) -> pd.DataFrame:
        """One row per linked member: node, joined (an id of its group) and links."""
        smallest = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, self.root, self.ids)
        linked = np.flatnonzero(self.counts)
        return pd.DataFrame(
            {"node": self.ids[linked], "joined": smallest[self.root[linked]], "links": self.counts[linked]}
        )


LINKS_SCHEMA = "node long, joined long, links long"
