"""The marketing team's media-spend sheet and its manual corrections.

The sheet arrives as text. Months must be exact ``yyyy-MM-dd`` dates and
amounts plain decimal numbers; anything else (a 'Total' footer, 'n/d', a
leading space, a thousands separator) becomes null instead of failing.
Both tables are small, fixed-size inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_month(text: Column | str) -> Column:
    """A yyyy-MM-dd text as a date; null unless the text is exactly that."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def parse_amount(text: Column | str) -> Column:
    """A plain decimal number as decimal(18,2), rounded half away from zero;
    null for blank or non-numeric text."""
    col = F.col(text) if isinstance(text, str) else text
    exact = F.when(col.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), col.try_cast("decimal(38,16)"))
    return F.round(exact, 2).cast("decimal(18,2)")


def read_budget(sheet: DataFrame) -> DataFrame:
    """Monthly total rows of the sheet (channel null), typed; repeats kept."""
    return sheet.filter(F.col("channel").isNull()).select(
        "entry_no",
        parse_month("month_ref").alias("month"),
        parse_amount("media_cost").alias("media_cost"),
    )


def read_channel_spend(sheet: DataFrame) -> DataFrame:
    """Per-channel spend rows of the sheet, typed."""
    return sheet.filter(F.col("channel").isNotNull()).select(
        "entry_no",
        parse_month("month_ref").alias("month"),
        "channel",
        parse_amount("media_cost").alias("media_cost"),
    )
