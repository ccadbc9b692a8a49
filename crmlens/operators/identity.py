"""Master customer ids: registrations of the same person, found by shared
taxpayer ids, e-mails and phones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.functions.text import clean_email, clean_phone
from crmlens.operators.components import connected_components, join_figures
from crmlens.session import materialize


def customer_identity(customers: DataFrame) -> DataFrame:
    """The master id of every register row: the smallest record id that can be
    reached over shared taxpayer ids (as stored), e-mails and phones (both
    cleaned), with the rows and distinct taxpayer ids of its group.

    Every row is linked with the first row that has the same value, not with
    all of them, so a phone that very many registrations share costs one link
    for each.
    """
    contacts = {"id": F.col("customer_id"), "email": clean_email(F.col("email")), "phone": clean_phone(F.col("phone"))}
    pairs = [F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in contacts.items()]
    shared = materialize(customers.select("record_id", F.inline(F.array(*pairs))).where("value IS NOT NULL"))
    first = shared.groupBy("kind", "value").agg(F.min("record_id").alias("first_id"))
    groups = connected_components(join_figures(shared, first, "kind", "value"), "record_id", "first_id")
    members = materialize(
        customers.select("record_id", "customer_id")
        .join(groups.withColumnRenamed("node", "record_id"), "record_id", "left")
        .select("record_id", "customer_id", F.coalesce("component", "record_id").alias("master_id"))
    )
    sizes = members.groupBy("master_id").agg(
        F.count("*").alias("group_rows"), F.count_distinct("customer_id").alias("group_ids")
    )
    return join_figures(members, sizes, "master_id").select("record_id", "customer_id", "master_id", "group_rows", "group_ids")
