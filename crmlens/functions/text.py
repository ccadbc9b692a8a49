"""Text clean-up for register fields, as native string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precomposed accented Latin letters and their unaccented forms, position by position.
_ACCENTED = "ÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝáàâãäåéèêëíìîïóòôõöúùûüçñýÿ"
_PLAIN = "AAAAAAEEEEIIIIOOOOOUUUUCNYaaaaaaeeeeiiiiooooouuuucnyy"


def strip_space(c: Column) -> Column:
    """Removes leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold_accents(c: Column) -> Column:
    """Removes accents, whether stored precomposed or as combining marks."""
    return F.translate(F.regexp_replace(c, r"\p{M}", ""), _ACCENTED, _PLAIN)


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def clean_city(c: Column) -> Column:
    """Accents removed, upper case, single inner spaces, trimmed; null when empty."""
    return blank_to_null(strip_space(F.regexp_replace(F.upper(fold_accents(c)), r"\s+", " ")))


def clean_email(c: Column) -> Column:
    """Trimmed, lower case; null unless exactly one '@' with text on both sides."""
    e = F.lower(strip_space(c))
    return F.when(e.rlike(r"^[^@]+@[^@]+$"), e)


def clean_phone(c: Column) -> Column:
    """Digits only, without a leading country code 55 on 12- or 13-digit
    numbers; kept only with 10 or 11 digits that are not all zeros."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    national = F.when(
        F.length(digits).isin(12, 13) & digits.startswith("55"), F.substring(digits, 3, 11)
    ).otherwise(digits)
    return F.when(F.length(national).isin(10, 11) & ~national.rlike(r"^0+$"), national)


def mask_name(c: Column) -> Column:
    """First word kept, each later word reduced to its initial and a dot."""
    words = F.split(strip_space(F.regexp_replace(c, r"\s+", " ")), " ")
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    initials = F.transform(rest, lambda w: F.concat(F.substring(w, 1, 1), F.lit(".")))
    return F.concat_ws(" ", F.element_at(words, 1), initials)
