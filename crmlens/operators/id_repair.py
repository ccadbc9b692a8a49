"""Sales keyed under a mistyped taxpayer id, returned to the customer it can mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.functions.taxpayer import is_valid_taxpayer_id, with_check_digits


def near_ids(digits: Column) -> Column:
    """Every valid id of the same length that differs in one digit, or only in the
    two check digits, as an array. Null for texts that aren't 11 or 14 digits.

    A valid id is fixed by the digits before the check digits. So these are the
    text with its check digits put right and, for an error further ahead, the
    texts with one other digit there that the check digits fit.
    """
    places = F.sequence(F.lit(1), F.length(digits) - 2)
    numerals = F.array(*[F.lit(str(n)) for n in range(10)])
    changed = F.flatten(F.transform(places, lambda i: F.transform(numerals, lambda n: F.overlay(digits, n, i, 1))))
    fitting = F.filter(changed, lambda candidate: candidate != digits)
    return F.when(with_check_digits(digits).isNotNull(), F.array_union(F.array(with_check_digits(digits)), fitting))


def repaired_ids(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Per typed id that the register lacks: what is wrong with it (``status``), the
    registered id that it stands for if there is just one, and its lines and
    amount, whatever their record type.

    ``format``: only its digits are registered. ``unregistered``: a valid id of
    somebody else. ``typo`` and ``ambiguous``: one, or several, registered ids lie
    within a typing error of it. ``unknown``: none does.

    Neighbours are made up from the typed ids, which are few, and looked up in
    the register, so no pair of ids is compared.
    """
    registered = register.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    typed = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
        .join(registered, "customer_id", "left_anti")
        .withColumn("digits", F.regexp_replace("customer_id", "[^0-9]", ""))
    )
    targets = registered.where(is_valid_taxpayer_id(F.col("customer_id"))).select(F.col("customer_id").alias("target"))
    written = typed.select("digits").distinct()
    neighbours = (
        written.withColumn("target", F.explode(near_ids(F.col("digits"))))
        .where(is_valid_taxpayer_id(F.col("target")))
        .join(targets, "target")
        .groupBy("digits")
        .agg(F.count("*").alias("near"), F.min("target").alias("nearest"))
    )
    same = targets.withColumn("same", F.lit(True)).withColumnRenamed("target", "digits")
    status = (
        F.when(F.col("same"), "format")
        .when(is_valid_taxpayer_id(F.col("digits")), "unregistered")
        .when(F.col("near") == 1, "typo")
        .when(F.col("near") > 1, "ambiguous")
        .otherwise("unknown")
    )
    meant = F.when(F.col("status") == "format", F.col("digits")).when(F.col("status") == "typo", F.col("nearest"))
    return (
        typed.join(same, "digits", "left")
        .join(neighbours, "digits", "left")
        .withColumn("status", status)
        .select("customer_id", "status", meant.alias("repaired_id"), "lines", "amount")
    )
