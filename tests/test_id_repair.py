"""Mistyped taxpayer ids against a plain Python search of the whole register.
All ids are made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from crmlens.functions.taxpayer import CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2, with_check_digits
from crmlens.operators.id_repair import repaired_ids


def _complete(stem):
    weights = (range(10, 1, -1), range(11, 1, -1)) if len(stem) == 9 else (CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2)
    for w in weights:
        stem += str(sum(int(d) * k for d, k in zip(stem, w)) * 10 % 11 % 10)
    return stem


def _expected(typed, register):
    digits = "".join(c for c in typed if c in "0123456789")
    valid = lambda i: i.isascii() and i.isdigit() and len(i) in (11, 14) and len(set(i)) > 1 and _complete(i[:-2]) == i
    targets = {i for i in register if i and valid(i)}
    near = [
        t for t in targets
        if len(t) == len(digits) and (sum(a != b for a, b in zip(t, digits)) == 1 or t[:-2] == digits[:-2])
    ]
    if digits in targets:
        return "format", digits
    if valid(digits):
        return "unregistered", None
    return ("typo", near[0]) if len(near) == 1 else ("ambiguous" if near else "unknown", None)


def test_repairs_match_a_search_of_the_register(spark):
    draw = random.Random(3)
    register = [_complete("".join(draw.choices("01", k=length))) for length in (9,) * 120 + (12,) * 40]
    register += ["123", None, "11111111111", f"{register[0][:3]}.{register[0][3:]}", register[0]]
    typed = ["", "abc", "000", "99999999999", f" {register[1]}", f"{register[2][:9]}-{register[2][9:]}", _complete("987654321")]
    for right in register[:120] + register[120:160]:
        at = draw.randrange(len(right))
        typed.append(right[:at] + draw.choice("0123456789") + right[at + 1 :])
        typed.append(right[:-2] + "".join(draw.choices("0123456789", k=2)))
    typed = sorted(set(typed) - set(register))
    lines = [(i, "V" if n % 2 else None, Decimal(n)) for n, i in enumerate(typed + typed[:5] + [None, register[3]])]
    sales = spark.createDataFrame(lines, "customer_id string, record_type string, amount decimal(18,2)")
    found = repaired_ids(sales, spark.createDataFrame([(i,) for i in register], "customer_id string")).collect()
    assert {r.customer_id: (r.status, r.repaired_id) for r in found} == {t: _expected(t, register) for t in typed}
    assert {s for s, _ in (_expected(t, register) for t in typed)} == {"format", "unregistered", "typo", "ambiguous", "unknown"}
    assert {r.customer_id: r.lines for r in found} == {t: 1 + (n < 5) for n, t in enumerate(typed)}


def test_check_digits(spark):
    ids = spark.createDataFrame([("52998224700",), ("11222333000100",), ("1",), ("",), (None,)], "i string")
    assert [r[0] for r in ids.select(with_check_digits(F.col("i"))).collect()] == ["52998224725", "11222333000181", None, None, None]
