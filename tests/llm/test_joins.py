"""Near-duplicate searches against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from crmlens.llm.groups import spread_over_cells
from crmlens.llm.ngram_join import bands_for, ngram_classes, ngram_hashes
from crmlens.llm.vectors import vector_classes
from crmlens.operators.components import connected_components
from pyspark.sql import functions as F


def _grouped(ids, linked):
    """Brute force: (smallest reachable id, number of links) per id."""
    root, links = {i: i for i in ids}, dict.fromkeys(ids, 0)
    for a, b in itertools.combinations(ids, 2):
        if linked(a, b):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {i: (root[i], links[i]) for i in ids}


def _grams(text):
    words = (text or "").split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def _texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    texts = {}
    for group in range(12):
        base = [word() for _ in range(draw.choice((4, 30, 120, 400)))]
        for _ in range(draw.choice((1, 2, 9))):
            copy = list(base)
            for _ in range(draw.choice((0, 0, 1, 3, 8))):
                copy[draw.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy)
    return texts


def test_ngram_classes_match_brute_force(documents):
    texts = _texts() | {900: None, 901: "", 902: " \n\t", 903: "one", 904: "one", 905: " one\n", 906: "é日本 ß", 907: "x" * 70_000}
    grams = {i: _grams(t) for i, t in texts.items()}
    linked = lambda a, b: bool(grams[a]) and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]) - 1e-9
    found = ngram_classes(documents(list(texts.items())))
    assert found.columns == ["doc_id", "class_id", "n_links"]
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _grouped(list(texts), linked)


def test_ngram_classes_odd_tables(documents):
    assert ngram_classes(documents([])).collect() == []
    rows = documents([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")])
    found = sorted(map(tuple, ngram_classes(rows.withColumn("bucket", F.lit(1)).withColumn("id", F.lit("x"))).collect()), key=str)
    assert found == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, None, 0)]


def test_repeated_ids_with_different_texts(documents):
    words = [[f"w{group}x{i}" for i in range(60)] for group in range(20)]
    rows = [(1, " ".join(w)) for w in words] + [(10 + g, " ".join([*w, "more"])) for g, w in enumerate(words)]
    found = sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in ngram_classes(documents(rows)).collect())
    assert found == [(1, 1, 1)] * 20 + [(10 + g, 1, 1) for g in range(20)]


def test_large_group_is_cut_into_cells(spark, documents, monkeypatch):
    monkeypatch.setattr("crmlens.llm.ngram_join.CELL_DOCUMENTS", 10)
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join([*base[: i + 100], f"own{i}", *base[i + 100 :]]) for i in range(60)}
    assert {tuple(r) for r in ngram_classes(documents(list(texts.items()))).collect()} == {(i, 0, 59) for i in texts}


def test_every_pair_meets_in_one_cell(spark):
    members = spark.range(40).withColumn("key", F.lit(1))
    cells = spread_over_cells(members, "key", "id", F.lit(4)).collect()
    met = [
        tuple(sorted((a["id"], b["id"])))
        for a, b in itertools.combinations(cells, 2)
        if (a["low"], a["high"]) == (b["low"], b["high"]) and (a["low"] == a["high"] or a["part"] != b["part"])
    ]
    assert sorted(met) == list(itertools.combinations(range(40), 2))


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.9999), (0.5, 0.9)):
        bands, rows = bands_for(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall and bands * rows <= 128


def test_long_words_and_texts_hash_alike():
    long = "y" * 200_000
    assert len(ngram_hashes(f"{long} {long}z", 1)) == 2
    words = " ".join(map(str, range(120_000)))
    assert len(ngram_hashes(words, 5)) == 120_000 - 4


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 200), (301, 300), (300, 301), (None, 5)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {300: 300, 301: 300}


def test_vector_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("crmlens.llm.vectors.CELL_VECTORS", 30)
    draw = np.random.default_rng(4)
    base = draw.standard_normal((40, 16))
    rows = [(i, (base[i % 40] * (1 + i % 3) + draw.normal(0, (0.02, 0.12, 0.2)[i % 3], 16)).tolist(), i % 40 % 3) for i in range(300)]
    rows += [(1000 + i, (base[0] + draw.normal(0, 0.01, 16)).tolist(), 0) for i in range(150)]
    rows += [(2000 + i, rows[5][1], rows[5][2]) for i in range(5)]
    # rows that link with nothing
    odd = [(3000, None, 0), (3001, [0.0] * 16, 0), (3002, [None] * 16, 0), (3003, [float("nan")] * 16, 0), (3004, [], 0)]
    odd += [(3005, rows[5][1], None), (3006, rows[5][1][:8], rows[5][2]), (3007, [float("inf")] * 16, 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    expected = _grouped(list(unit), lambda a, b: label[a] == label[b] and unit[a] @ unit[b] >= 0.98)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("component", F.lit("x"))
    found = {r["vec_id"]: r for r in vector_classes(table, window=16).collect()}
    assert {i: (found[i]["component_id"], found[i]["n_links"]) for i in unit} == expected
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd)
    assert vector_classes(table.limit(0)).collect() == []


@pytest.mark.parametrize(("typical", "cell"), [(0.9, 50), (0.5, 50)])
def test_near_vectors_among_close_ones(spark, monkeypatch, typical, cell):
    monkeypatch.setattr("crmlens.llm.vectors.CELL_VECTORS", cell)
    draw = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    topic = unit(draw.standard_normal(64))
    base = unit(typical**0.5 * topic + (1 - typical) ** 0.5 * unit(draw.standard_normal((6_000, 64))))
    near = unit(base[:600] + 0.19 * unit(draw.standard_normal((600, 64))))
    every = np.concatenate([base, near])
    close = np.triu(every @ every.T >= 0.98, 1)
    assert close.sum() > 500
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(every)], "vec_id long, embedding array<double>, label int")
    links = {r["vec_id"]: r["n_links"] for r in vector_classes(table, window=16).collect()}
    assert sum(links.values()) >= 0.998 * 2 * close.sum()
    assert all(links[i] <= n for i, n in enumerate((close | close.T).sum(axis=1)))
