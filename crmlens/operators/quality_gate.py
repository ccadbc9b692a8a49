"""Checks of sale lines before the marts use them.

Copies of a line are counted first, so a line repeated millions of times is
one row from then on: the checks and both outputs carry its number of copies.
Nearly all lines are different, so they are dealt out by their key before they
are counted: the tasks that read the table hold no lines in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlens.functions.taxpayer import is_valid_taxpayer_id

RULES = ("repeated_line", "unknown_store", "store_not_open", "unknown_record_type", "invalid_customer_id")
RECORD_TYPES = ("V", "D", "R", "C")
LINE_KEY = ("store_id", "sale_id", "line_no")
# Lines that one task sorts to find their copies.
TASK_LINES = 1_500_000
# A line with a larger share of all rows is counted where it is read, since all
# its copies would otherwise go to one task.
FREQUENT = 0.001


def counted_lines(sales: DataFrame) -> DataFrame:
    """Every distinct line with ``n``, its number of copies."""
    line = F.xxhash64(*LINE_KEY)
    # Holds every frequent line and may hold others; both ways count exactly.
    frequent = sales.select(line.alias("line")).stat.freqItems(["line"], FREQUENT).first()[0]
    often = line.isin(frequent or [])
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, -(-sales.count() // TASK_LINES))
    # The number of the last copy is the number of copies.
    copies = Window.partitionBy(*sales.columns).orderBy(*LINE_KEY)
    rare = (
        sales.where(~often)
        .repartition(tasks, *LINE_KEY)
        .select("*", F.row_number().over(copies).alias("n"), F.lead(F.lit(True)).over(copies).alias("more"))
        .where("more IS NULL")
        .drop("more")
    )
    return rare.union(sales.where(often).groupBy(*sales.columns).agg(F.count("*").alias("n")))


def checked_lines(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Every distinct line with ``copies`` and ``reasons``, the rules that
    these copies break (empty: accepted). Of repeated lines one copy is spared
    the rule against repeats, so such a line gives two rows."""
    shops = stores.select(F.col("store_id").alias("shop"), "opened_on", "closed_on")
    joined = counted_lines(sales).join(shops, F.col("store_id") == F.col("shop"), "left")
    broken = {
        "unknown_store": F.col("shop").isNull(),
        "store_not_open": (F.col("sale_date") < F.col("opened_on")) | (F.col("sale_date") > F.col("closed_on")),
        "unknown_record_type": F.col("record_type").isNull() | ~F.col("record_type").isin(*RECORD_TYPES),
        "invalid_customer_id": F.col("customer_id").isNotNull() & ~is_valid_taxpayer_id(F.col("customer_id")),
    }
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))
    parts = F.array(
        F.struct(F.lit(1).cast("long").alias("copies"), F.col("found").alias("reasons")),
        F.struct((F.col("n") - 1).alias("copies"), F.array_append("found", F.lit("repeated_line")).alias("reasons")),
    )
    return (
        joined.withColumn("found", reasons)
        .select(*sales.columns, F.inline(parts))
        .where("copies > 0")
    )


def gate_report(checked: DataFrame) -> DataFrame:
    """Lines and amount per rule, quarantined, accepted and in total."""
    outcomes = {rule: F.array_contains("reasons", rule) for rule in RULES}
    outcomes |= {"quarantined": F.size("reasons") > 0, "accepted": F.size("reasons") == 0, "total": F.lit(True)}
    sums = checked.agg(
        *[
            F.struct(
                F.lit(name).alias("outcome"),
                F.coalesce(F.sum(F.when(holds, F.col("copies"))), F.lit(0)).cast("long").alias("lines"),
                F.coalesce(F.sum(F.when(holds, F.col("amount") * F.col("copies"))), F.lit(0))
                .cast("decimal(28,2)")
                .alias("amount"),
            ).alias(name)
            for name, holds in outcomes.items()
        ]
    )
    return sums.select(F.inline(F.array(*outcomes)))
