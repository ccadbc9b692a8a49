"""Brazilian taxpayer id checks (person CPF, 11 digits; company CNPJ, 14
digits) with the official modulo-11 check digits, as column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check-digit weights of the company id, first and second digit.
CNPJ_WEIGHTS_1 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS_2 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _digit(c: Column, i: int) -> Column:
    return F.substring(c, i, 1).cast("int")


def _check(c: Column, weights) -> Column:
    total = sum((_digit(c, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    # 11 - (total mod 11), or 0 when the remainder is 0 or 1.
    return (total * 10 % 11) % 10


def is_valid_cpf(c: Column) -> Column:
    shape = c.rlike(r"^[0-9]{11}$") & ~c.rlike(r"^([0-9])\1{10}$")
    first = _check(c, range(10, 1, -1)) == _digit(c, 10)
    second = _check(c, range(11, 1, -1)) == _digit(c, 11)
    return shape & first & second


def is_valid_cnpj(c: Column) -> Column:
    shape = c.rlike(r"^[0-9]{14}$") & ~c.rlike(r"^([0-9])\1{13}$")
    first = _check(c, CNPJ_WEIGHTS_1) == _digit(c, 13)
    second = _check(c, CNPJ_WEIGHTS_2) == _digit(c, 14)
    return shape & first & second


def is_valid_taxpayer_id(c: Column) -> Column:
    """True for a valid person or company id; false otherwise, null included."""
    cpf = F.when(c.rlike(r"^[0-9]{11}$"), is_valid_cpf(c))
    cnpj = F.when(c.rlike(r"^[0-9]{14}$"), is_valid_cnpj(c))
    return F.coalesce(cpf, cnpj, F.lit(False))


def with_check_digits(c: Column) -> Column:
    """An id of 11 or 14 digits with its last two replaced by the right check
    digits; null for other texts."""

    def completed(length: int, first_weights, second_weights) -> Column:
        stem = F.substring(c, 1, length - 2)
        longer = F.concat(stem, _check(stem, first_weights).cast("string"))
        return F.concat(longer, _check(longer, second_weights).cast("string"))

    person = F.when(c.rlike(r"^[0-9]{11}$"), completed(11, range(10, 1, -1), range(11, 1, -1)))
    return person.when(c.rlike(r"^[0-9]{14}$"), completed(14, CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2))
