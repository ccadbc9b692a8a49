"""Language identification: the sequence search against brute force, spans of
mixed texts and held-out accuracy."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from crmlens.llm.language import UNKNOWN, best_sequence, fit_languages, label_text, languages

# Made-up texts from common words of four languages.
WORDS = {
    "de": "der die und nicht ist ein eine mit auf für wird sich auch nach über haben schon zwischen große",
    "en": "the and not is with for was that which have this from they would there about between people",
    "ru": "и не что это как она они только было если когда между большой человек время",
    "es": "el los y no es una con para que como pero más este entre sobre también cuando muy señor",
}


def _text(draw, lang, words=60):
    return " ".join(draw.choices(WORDS[lang].split(), k=words))


def test_best_sequence_matches_brute_force():
    draw = np.random.default_rng(4)
    for trial in range(300):
        scores = draw.normal(0, 3, (draw.integers(1, 7), draw.integers(1, 4)))
        penalty = draw.choice([0.5, 2.0, 8.0])
        value = lambda path: sum(scores[i, s] for i, s in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(scores.shape[1]), repeat=len(scores))))
        assert abs(value(best_sequence(scores, penalty)) - best) < 1e-9


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(8)
    rows = [(i, _text(draw, lang), lang) for i, lang in enumerate(list(WORDS) * 40)] + [(None, "x", None), (1, None, "en")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_rows=1_000)
    assert model.languages == ("de", "en", "es", "ru")

    unseen = [(lang, _text(draw, lang, 12)) for lang in WORDS for _ in range(50)]
    found = spark.createDataFrame(unseen, "lang string, text string").select("lang", languages(F.col("text"), model).alias("f"))
    assert found.where("lang = f.lang").count() >= 198

    german, spanish = _text(draw, "de"), _text(draw, "es")
    main, share, begins, langs = label_text(f"{german}\n{spanish}, {german}", model)
    assert (main, langs) == ("de", ["de", "es", "de"])
    assert begins == [0, len(german) + 1, len(german) + len(spanish) + 3] and 0.5 < share < 0.8
    assert label_text("这是一个句子 " + german, model)[0] == "de"


def test_odd_texts(spark):
    rows = [(1, "hello there", "en"), (2, "hallo ihr", "de")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for text in (None, "", " \n", "123 --", "́"):
        assert label_text(text, model) == (UNKNOWN, 0.0, [], [])
    assert label_text("这是", model)[0] in model.languages  # a script that no language was seen in
    assert label_text("hello " * 100_000 + "x" * 1_500_000, model)[3][0] == "en"  # one word of any length
    none = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert label_text("hello", none)[0] == UNKNOWN
