"""Mixing the sources of a corpus to target shares by repeating or thinning
out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.llm.tables import broadcast_if_small, numbered
from crmlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def size_in_words(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: Sequence[float], most: float) -> DataFrame:
    """Target size per source, from a table of ``source`` and ``source_size``.

    The sources in code-point order, null last, take the weights of ``cycle``
    in turn and share the total size by them. No target exceeds ``most``
    times its source's size; what is above goes to the others by weight until
    none is above.
    """
    ranked = numbered(sizes, F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, cycle))), (F.pmod("position", F.lit(len(cycle))) + 1).cast("int"))
    weighted = materialize(ranked.select("source", "source_size", weight.alias("weight")))
    limit = F.col("source_size") * float(most)
    total, weights = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / weights if weights else 0.0
    while True:
        above = F.lit(level) * F.col("weight") >= limit
        full, free = weighted.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        higher = ((total or 0) - (full or 0.0)) / free if free else level
        if higher <= level:
            break
        level = higher
    return weighted.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def mix_plan(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 17, text_col: str = "text",
    source_col: str = "source", id_col: str = "doc_id",
) -> DataFrame:
    """The documents with a struct column ``mix``: size, source_size, target
    (see ``source_targets``) and copies, how often the mix takes the document.

    A source's repetition rate is its target over its size. A document is
    taken floor(rate) times, and once more with the fraction as probability,
    drawn from a hash of the seed, its id and its text, so that reruns agree.

    A null source is a source of its own. Null and empty texts have size 0; a
    source without any words keeps its documents once. Rows that repeat a
    document are drawn alike. An existing column ``mix`` is replaced.
    """
    key, size = F.col(source_col), size_in_words(F.col(text_col))
    sizes = materialize(docs.groupBy(key.alias("source")).agg(F.sum(size).alias("source_size")))
    targets = source_targets(sizes, cycle, most).select(
        F.struct(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none")).alias("_mix_key"),
        F.struct("source_size", "target").alias("_mix_source"),
    )
    found = docs.withColumn(
        "_mix_key", F.struct(F.coalesce(key, F.lit("")).alias("name"), key.isNull().alias("none"))
    ).join(broadcast_if_small(targets), "_mix_key")
    of = F.col("_mix_source")
    rate = F.when(of.source_size > 0, of.target / of.source_size).otherwise(1.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    mix = F.struct(size.alias("size"), of.source_size.alias("source_size"), of.target.alias("target"), copies.alias("copies"))
    return found.withColumn("mix", mix).drop("_mix_key", "_mix_source")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the documents' rows, each as often as ``mix_plan``
    (which takes the options) has it, with the columns of ``docs``."""
    plan = mix_plan(docs, **options).where("mix.copies > 0")
    repeated = plan.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
    return repeated.select(*docs.columns) if "mix" not in docs.columns else repeated.drop("_mix_copy")
