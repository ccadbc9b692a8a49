"""Report tables as the dashboard shows them: headline cards and the channel
table as text, and the retention cohorts as a wide matrix. All of them start
from small results or stored marts, never from sale lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.numeric import change_direction, money_text, multiple_text, percent_text


def executive_cards(kpis_yoy: DataFrame) -> DataFrame:
    """Four headline cards from the one row of executive_kpis_yoy, in order:
    revenue, active customers, ticket and frequency, each with its change
    against a year earlier."""
    cards = [
        ("Receita Total", money_text("revenue", 0), "revenue"),
        ("Clientes Ativos", F.format_number("customers", 0), "customers"),
        ("Ticket Medio", money_text("avg_ticket"), "avg_ticket"),
        ("Frequencia", multiple_text("frequency"), "frequency"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(position).alias("position"),
                F.lit(title).alias("title"),
                text.alias("value_text"),
                F.col(f"{measure}_change_pct").alias("change"),
            )
            for position, (title, text, measure) in enumerate(cards, 1)
        ]
    )
    arrow = F.when(F.col("change") >= 0, F.lit("▲ ")).otherwise(F.lit("▼ "))
    return (
        kpis_yoy.select(F.inline(rows))
        .select(
            "position",
            "title",
            "value_text",
            change_direction("change").alias("direction"),
            F.concat(arrow, percent_text(F.abs("change")), F.lit(" vs. ano ant.")).alias("change_text"),
        )
        .orderBy("position")
    )


def channel_report(summary: DataFrame) -> DataFrame:
    """channel_summary with its money, multiples and shares as text."""
    return summary.select(
        "channel",
        "customers",
        "sales",
        money_text("revenue", 0).alias("revenue"),
        money_text("ltv").alias("ltv"),
        money_text("avg_ticket").alias("avg_ticket"),
        multiple_text("frequency", grouped=False).alias("frequency"),
        percent_text("revenue_share_pct").alias("revenue_share"),
    )


def retention_heatmap(
    cohorts: DataFrame, cutoff: dt.date = config.DEFAULT_CUTOFF, as_of: dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """cohort_activity as one row per cohort, with the retention percentage of
    each month since acquisition in columns m0, m1, and so on up to as_of."""
    last = as_of.replace(day=1)
    months = (last.year - cutoff.year) * 12 + last.month - cutoff.month

    def customers(offset: int):
        return F.max(F.when(F.col("months_since") == offset, F.col("customers")))

    return (
        cohorts.where((F.col("cohort_month") <= F.lit(last)) & (F.col("activity_month") <= F.lit(last)))
        .groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"))
        .agg(
            customers(0).alias("cohort_size"),
            *[(customers(i) / customers(0) * 100.0).alias(f"m{i}") for i in range(months + 1)],
        )
        .orderBy("cohort")
    )
