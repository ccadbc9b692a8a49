"""Removal of people who were anonymised under the privacy law."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSONAL_DETAILS = ("full_name", "birth_date", "email", "phone")


def id_digits(column: str) -> Column:
    """The digits 0 to 9 of an id, however it was typed; null when it has none."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(digits != "", digits)


def erased_people(customers: DataFrame) -> DataFrame:
    """The ids, as digits, that any registration marks as anonymised."""
    return customers.where("is_anonymized").select(id_digits("customer_id").alias("erased_id")).dropna().distinct()


def erase(table: DataFrame, erased: DataFrame) -> DataFrame:
    """All rows of a table, those of erased people without their customer id.

    In a register (a table with ``is_anonymized``), rows that carry the flag are
    erased too, and erased rows lose name, birth date, e-mail and phone. Every
    other value stays, so totals don't change. Store ``erased`` first: Spark then
    knows its size and joins it without moving the table where it is small.
    """
    gone = F.col("erased_id").isNotNull()
    personal = ["customer_id"]
    if "is_anonymized" in table.columns:
        gone |= F.coalesce("is_anonymized", F.lit(False))
        personal += PERSONAL_DETAILS
    joined = table.join(erased, id_digits("customer_id") == F.col("erased_id"), "left")
    return joined.select(*[F.when(~gone, F.col(c)).alias(c) if c in personal else F.col(c) for c in table.columns])


def erased_rows(before: DataFrame, after: DataFrame) -> int:
    """How many rows ``erase`` erased: those without an id now, less those that had none and no flag either."""
    flagged = F.coalesce("is_anonymized", F.lit(False)) if "is_anonymized" in before.columns else F.lit(False)
    return after.where("customer_id is null").count() - before.where(F.col("customer_id").isNull() & ~flagged).count()
