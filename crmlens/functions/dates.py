"""Month arithmetic and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlens import config

_EN_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_c(d), "month")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from earlier to later (year and month parts only)."""
    a, b = _c(later), _c(earlier)
    return (12 * (F.year(a) - F.year(b)) + F.month(a) - F.month(b)).cast("int")


def _month_name(d: Column, names) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d))


def en_month_label(d: Column | str) -> Column:
    """'Jan/2025': English three-letter month and four-digit year."""
    d = _c(d)
    return F.concat(_month_name(d, _EN_MONTHS), F.lit("/"), F.date_format(d, "yyyy"))


def en_short_month_label(d: Column | str) -> Column:
    """'Jan/25': English three-letter month and two-digit year."""
    d = _c(d)
    return F.concat(_month_name(d, _EN_MONTHS), F.lit("/"), F.date_format(d, "yy"))


def pt_month_label(d: Column | str) -> Column:
    """'Out/25': Portuguese three-letter month and two-digit year; null stays null."""
    d = _c(d)
    return F.concat(_month_name(d, config.PT_MONTHS), F.lit("/"), F.date_format(d, "yy"))
