"""The Merkle manifest against a plain Python version."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crmlens.llm.manifest import folded_root, merkle_manifest, siblings

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(digests, fanout):
    """The root, and per digest the siblings from the bottom up."""
    beside, level = [""] * len(digests), [(d, [i]) for i, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), fanout):
            run = level[start : start + fanout]
            for own, (_, members) in enumerate(run):
                for m in members:
                    beside[m] += "".join(d for i, (d, _) in enumerate(run) if i != own)
            above.append((_hash(*(d for d, _ in run)), [m for _, members in run for m in members]))
        level = above
    return level[0][0], beside


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 256)])
def test_manifest_matches_plain_python(spark, monkeypatch, fanout, block):
    monkeypatch.setattr("crmlens.llm.manifest.BLOCK_NODES", block)
    langs = ["en"] * 61 + ["fr"] * 8 + [None] * 5 + ["é"] + [""] * 2
    rows = [(i * 7 % 1009, None if i % 5 == 0 else f"s{i}", lang, None if i % 11 == 0 else i, [None, "", "é\n" * i][i % 3]) for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    table = table.withColumns({"tree": F.lit(1), "digest": F.lit("x")}).repartition(5)

    expected, subroots = {}, []
    for lang in sorted(set(langs), key=lambda v: (v is not None, (v or "").encode())):
        ids = sorted(r[0] for r in rows if r[2] == lang)
        leaves = [_leaf(next(r for r in rows if r[0] == i)) for i in ids]
        subroot, beside = _tree(leaves, fanout)
        subroots.append(subroot)
        expected |= {i: [leaf, subroot, b, len(subroots) - 1] for i, leaf, b in zip(ids, leaves, beside)}
    root, upper = _tree(subroots, fanout)
    expected = {i: (leaf, subroot, root, b + upper[at], root) for i, (leaf, subroot, b, at) in expected.items()}

    found = merkle_manifest(table, COLUMNS, "lang", "doc_id", fanout, keep=["doc_id"])
    found = found.select("doc_id", "leaf", "subroot", "root", siblings(F.col("path")), folded_root(F.col("leaf"), F.col("path")))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_odd_tables(documents):
    assert merkle_manifest(documents([]), COLUMNS, "lang", "doc_id").collect() == []
    docs = documents([(None, None), (None, "a"), (1, "x"), (1, "x")])
    found = merkle_manifest(docs, COLUMNS, "lang", "doc_id", keep=["doc_id"])
    rows = found.withColumn("folded", folded_root(F.col("leaf"), F.col("path"))).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None", "None"]
    assert len({r["root"] for r in rows}) == 1 and all(r["folded"] == r["root"] for r in rows)
    again = merkle_manifest(docs.repartition(3), COLUMNS, "lang", "doc_id").first()
    assert again["root"] == rows[0]["root"]
    one = merkle_manifest(documents([(1, "only")]), COLUMNS, "lang", "doc_id").first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
