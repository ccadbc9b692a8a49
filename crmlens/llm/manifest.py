"""Merkle manifest of a table: one root stands for all rows, and each row has a
path that proves its place below the root without the other rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.llm.tables import broadcast_if_small, numbered
from crmlens.session import materialize

BLOCK_NODES = 256
MOST_LEVELS = 64
BROADCAST_BYTES = 32_000_000
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of a row. Each value goes in as its length in UTF-8
    bytes, a colon and itself, null as a dash, so no two rows look alike."""
    texts = [c.cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s.before, below, s.after), 256))


def siblings(path: Column) -> Column:
    """The digests beside the path, from the row up, as one text."""
    return F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), "")


def _climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """Takes blocks of consecutive nodes up to one node each.

    On each level the children of a parent are spread into one column per slot.
    Hashing the columns together gives the parent; leaving out a child's own
    column gives its siblings, which its members add to their paths. A block is
    dealt to a task once, and all its levels are worked out there. A tree that
    has come down to one node stays as it is.
    """
    levels, size = 1, fanout
    while size * fanout <= BLOCK_NODES:
        levels, size = levels + 1, size * fanout
    rows = nodes.select(
        "tree",
        F.floor(F.col("position") / size).alias("block"),
        (F.col("position") % size).alias("place"),
        "total",
        "digest",
        F.array(F.struct("item", F.array().cast(PATH).alias("path"))).alias("members"),
    ).repartition("tree", "block")
    for _ in range(levels):
        slot = F.col("place") % fanout
        columns = [F.max(F.when(slot == i, F.col("digest"))).alias(f"digest_{i}") for i in range(fanout)]
        columns += [F.first(F.when(slot == i, F.col("members")), ignorenulls=True).alias(f"members_{i}") for i in range(fanout)]
        parents = rows.groupBy("tree", "block", "total", F.floor(F.col("place") / fanout).alias("place")).agg(*columns)
        digests = [F.col(f"digest_{i}") for i in range(fanout)]
        grows = F.col("total") > 1
        members = [_with_siblings(f"members_{i}", grows, digests[:i], digests[i + 1 :]) for i in range(fanout)]
        rows = parents.select(
            "tree",
            "block",
            "place",
            F.ceil(F.col("total") / fanout).alias("total"),
            F.when(grows, F.sha2(F.concat_ws("", *digests), 256)).otherwise(digests[0]).alias("digest"),
            F.flatten(F.filter(F.array(*members), lambda m: m.isNotNull())).alias("members"),
        )
    return rows.drop("place")


def _with_siblings(members: str, grows: Column, before: list[Column], after: list[Column]) -> Column:
    step = F.array(F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")))
    longer = F.transform(F.col(members), lambda m: F.struct(m["item"].alias("item"), F.concat(m["path"], step).alias("path")))
    return F.when(grows, longer).otherwise(F.col(members))


def _paths(nodes: DataFrame, fanout: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per node its ``item``, ``path``, ``subroot`` and ``root``.

    Blocks go up step by step until every tree is one node; ``crown`` says what
    is above those. The paths then come down again to the blocks' members.
    """
    blocks = materialize(_climb(nodes, fanout))
    tallest, count = blocks.agg(F.max("total"), F.count("*")).first()
    if (tallest or 0) <= 1:
        above = crown(blocks.select("tree", "digest")).withColumn("block", F.lit(0).cast("long"))
    else:
        parents = blocks.select("tree", F.col("block").alias("position"), "total", "digest", F.struct("tree", "block").alias("item"))
        above = _paths(parents, fanout, crown).select("item.*", "path", "subroot", "root")
    if count * MOST_LEVELS * fanout * 64 <= BROADCAST_BYTES:  # a path holds that much at most
        above = F.broadcast(above)
    joined = blocks.select("tree", "block", "members").join(above, ["tree", "block"])
    return joined.select(F.explode("members").alias("member"), "path", "subroot", "root").select(
        "member.item", F.concat("member.path", "path").alias("path"), "subroot", "root"
    )


def merkle_manifest(
    table: DataFrame, columns: Sequence[str], tree_col: str, order_col: str, fanout: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """A Merkle tree over the rows of each value of ``tree_col``, in the order of
    ``order_col``, and one over the roots of those, in the order of the values.

    Returns per row the columns named in ``keep``, ``leaf`` (the digest of the
    given columns), ``subroot`` (the root of its tree), ``root`` and ``path``: for
    each level above the leaf what stands before and after it among its parent's
    children, which ``folded_root`` and ``siblings`` read.

    A parent has ``fanout`` children, the last one of a level may have fewer; a
    tree of one row is its leaf. Nulls come first in every order, and rows with
    equal order values follow their digests, so equal tables have equal roots.
    Columns that aren't named play no part; an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = materialize(
        table.select(
            tree.alias("tree"),
            F.col(order_col).alias("order"),
            row_digest(*map(F.col, columns)).alias("digest"),
            F.struct(F.lit(0).alias("_"), *keep).alias("kept"),
        )
    )
    placed = numbered(leaves, F.col("tree"), F.col("order"), F.col("digest"))
    trees = placed.groupBy("tree").agg(F.min("position").alias("begin"), F.count("*").alias("total"))
    nodes = placed.join(broadcast_if_small(materialize(trees)), "tree").select(
        "tree", (F.col("position") - F.col("begin")).alias("position"), "total", "digest", F.struct("kept", "digest").alias("item")
    )

    def join_trees(subroots: DataFrame) -> DataFrame:
        total = F.lit(subroots.count()).cast("long").alias("total")
        item = F.struct("tree", "digest").alias("item")
        ordered = numbered(subroots, F.col("tree")).select(F.lit("").alias("tree"), "position", total, "digest", item)
        top = lambda root: root.select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
        return _paths(ordered, fanout, top).select("item.tree", "path", F.col("item.digest").alias("subroot"), "root")

    found = _paths(nodes, fanout, join_trees)
    return found.select(*[F.col("item.kept")[k].alias(k) for k in keep], F.col("item.digest").alias("leaf"), "subroot", "root", "path")
