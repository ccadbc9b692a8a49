"""Sale-type to channel mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crmlens import config


def channel(sale_type: Column | str = "sale_type", taxonomy: str = "wide") -> Column:
    """Channel of a sale line under the chosen taxonomy ('wide' or 'narrow').

    Values are matched exactly as stored; anything unmapped, null included,
    is OUTROS.
    """
    col = F.col(sale_type) if isinstance(sale_type, str) else sale_type
    mapping = config.TAXONOMIES[taxonomy]
    expr = None
    for name, types in mapping.items():
        cond = col.isin(*types)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.OTHER))


def is_store(sale_type: Column | str = "sale_type") -> Column:
    """True for physical-store sale types; null-safe (null gives false)."""
    col = F.col(sale_type) if isinstance(sale_type, str) else sale_type
    return F.coalesce(col.isin(*config.STORE_TYPES), F.lit(False))


def is_digital(sale_type: Column | str = "sale_type") -> Column:
    """True for app and site sale types; null-safe (null gives false)."""
    col = F.col(sale_type) if isinstance(sale_type, str) else sale_type
    return F.coalesce(col.isin(*config.DIGITAL_TYPES), F.lit(False))
