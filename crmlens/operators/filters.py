"""Row filters shared by the reports: channel sets, inclusive periods, the
same period a year earlier, closed months and adult ages. All are literal
predicates, so they stay pushable to the scan when applied to raw lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens import config
from crmlens.functions.dates import month_start


def filter_channels(df: DataFrame, include: Iterable[str] | None = None, exclude: Iterable[str] = (), column: str = "channel") -> DataFrame:
    """Keeps rows whose channel is in include (all when None) and not in exclude."""
    out = df
    if include is not None:
        out = out.filter(F.col(column).isin(*include))
    exclude = list(exclude)
    if exclude:
        out = out.filter(~F.col(column).isin(*exclude))
    return out


def filter_period(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Inclusive date range; a monthly row passes when its first day is inside."""
    return df.filter(F.col(column).between(F.lit(start), F.lit(end)))


def one_year_back(d: dt.date) -> dt.date:
    """The same day a calendar year earlier; 29 February becomes 28 February."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def prior_year_period(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """filter_period with both ends moved back one calendar year."""
    return filter_period(df, column, one_year_back(start), one_year_back(end))


def closed_months(df: DataFrame, as_of: dt.date, column: str = "month", start: dt.date | None = None) -> DataFrame:
    """Drops the month in progress at as_of (and months before start, when given)."""
    out = df.filter(F.col(column) < month_start(F.lit(as_of)))
    if start is not None:
        out = out.filter(F.col(column) >= F.lit(start))
    return out


def adult_ages(df: DataFrame, lo: int = config.ADULT_AGE_MIN, hi: int = config.ADULT_AGE_MAX, column: str = "age") -> DataFrame:
    """Inclusive age range."""
    return df.filter(F.col(column).between(lo, hi))
