"""Document quality: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.llm.boosting import BoostedTrees, fit_trees
from crmlens.llm.samples import labelled_texts

STATISTICS = (
    "characters", "words", "word_length", "lines", "words_per_line", "distinct_words", "commonest_word", "repeated_neighbours",
    "capital_words", "distinct_lines", "odd_lines", "upper", "digits", "stops", "commas", "exclamations", "bars", "symbols", "beyond_ascii",
)
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[]\\^_`{}~", np.uint8)
_NO_TEXT = [0.0] * len(STATISTICS)


def statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for a text: logarithms of its sizes, and
    shares of its words, lines or bytes. All are 0 for a text without words."""
    words = (text or "").split()
    if not words:
        return _NO_TEXT
    count, lines = len(words), [s for s in text.split("\n") if s]
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = int(raw.sum())
    kinds = Counter(words)
    symbols = [sum(map(line.count, "#$%&*|!")) > 0.03 * len(line) for line in lines]
    shares = [
        len(kinds) / count,
        max(kinds.values()) / count,
        sum(map(eq, words, words[1:])) / count,
        sum(n for word, n in kinds.items() if len(word) > 1 and word.isupper()) / count,
        len(set(lines)) / len(lines),
        sum(symbols) / len(lines),
    ]
    marks = [raw[65:91].sum(), raw[48:58].sum(), raw[46], raw[44], raw[33], raw[124], raw[_SYMBOLS].sum(), raw[128:].sum()]
    return [np.log1p(size), np.log1p(count), size / count, np.log1p(len(lines)), np.log1p(count / len(lines)), *shares, *(m / size for m in marks)]


def _statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most_rows: int = 10_000) -> BoostedTrees:
    """Fits the classifier on at most ``most_rows`` labelled documents (see
    ``labelled_texts``). Their statistics are worked out in Spark; only these
    numbers come to the driver. Language, source and id play no part."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "values": list(_statistics_of(frame["text"]))})

    sample = labelled_texts(docs, labels, label_col, most_rows).mapInPandas(measure, "label int, values array<double>").collect()
    x = np.array([r["values"] for r in sample], float).reshape(-1, len(STATISTICS))
    y = np.array([r["label"] for r in sample], float)
    order = np.lexsort([*x.T, y])  # the rows arrive in any order
    return fit_trees(x[order], y[order])


def quality_scores(text: Column, model: BoostedTrees) -> Column:
    """Probability, from 0 to 1, that a text is of good quality. Null, empty and
    blank texts all get the score that the trees give to a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_statistics_of(texts)))

    return score(text)
