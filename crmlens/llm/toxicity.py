"""Toxicity by a classifier chain: linear models for one category after the
other, each of which also sees the probabilities of the earlier ones."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.llm.samples import labelled_texts
from crmlens.session import materialize

WORD = re.compile(r"\w+")
LENGTHS = (4, 5, 6, 8)
SHORTEST = 4
CATEGORIES = ("repeated", "dense", "toxic")
FOLDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """terms: the words and word beginnings that the models look for. weights:
    per category one for each term, for the two counts and for each earlier
    category, then a constant."""

    terms: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        """A row per text with the probability of each category."""
        return chain(_term_matrix(texts, self.terms), self.weights)


def _stems(word: str) -> set[str]:
    """A word's beginnings of the given lengths, and the whole word, however
    short, marked as such."""
    return {word[:n] for n in LENGTHS if len(word) >= n} | {word + "$"}


def _term_matrix(texts: pd.Series, terms: dict[str, int]) -> np.ndarray:
    """Per text which terms occur, then the logarithms of how many different
    ones do and how many there are per thousand words."""
    known = {t[:SHORTEST].removesuffix("$") for t in terms}
    found = np.zeros((len(texts), len(terms) + 2), np.float32)
    for row, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        hits = 0
        for word in {w for w in set(words) if w[:SHORTEST] in known}:
            places = [terms[s] for s in _stems(word) if s in terms]
            found[row, places] = 1
            hits += bool(places)
        found[row, -2:] = np.log1p(hits), np.log1p(1000 * hits / max(1, len(words)))
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chain(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Passes rows through the models in turn."""
    found = np.empty((len(x), 0))
    for w in weights:
        found = np.column_stack([found, _sigmoid(np.column_stack([x, found]) @ w[:-1] + w[-1])])
    return found


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last one is
    the constant, which is not held down."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w = np.zeros(x.shape[1])
    hold = np.full(len(w), ridge)
    hold[-1] = 1e-3
    for _ in range(steps):
        chance = _sigmoid(x @ w)
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.diag(hold), x.T @ (y - chance) - hold * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray, unseen_x: list[np.ndarray]) -> list[np.ndarray]:
    """One model per column of labels. What a later model sees of an earlier
    category while it is fitted are predictions by models that had not seen the
    row. ``unseen_x[k]`` has all rows with the terms chosen without fold k."""
    weights, earlier = [], np.empty((len(x), 0))
    for y in labels.T:
        weights.append(fit_linear(np.column_stack([x, earlier]), y))
        unseen = np.zeros(len(x))
        for k, terms in enumerate(unseen_x):
            own, rows = fold == k, np.column_stack([terms, earlier])
            if own.any() and not own.all():
                w = fit_linear(rows[~own], y[~own])
                unseen[own] = _sigmoid(rows[own] @ w[:-1] + w[-1])
        earlier = np.column_stack([earlier, unseen])
    return weights


def telling_terms(sample: DataFrame, most_terms: int) -> list[dict[str, int]]:
    """The words and word beginnings that tell toxic texts from others best, by
    how much more often than by chance they stand in toxic ones; most texts
    that have them are toxic. First those of all rows, then those of all rows
    but each fold's."""

    def stems(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, label, fold in zip(frame["text"], frame["label"], frame["fold"]):
                words = set(WORD.findall((text or "").lower()))
                found = pd.Series(list(set().union(*map(_stems, words))), dtype=object)
                yield pd.DataFrame({"term": found, "label": label, "fold": fold})

    rows = {r[0]: r[1:] for r in sample.groupBy("fold").agg(F.sum("label"), F.count("*")).collect()}
    counted = sample.mapInPandas(stems, "term string, label int, fold int").groupBy("term")
    left_out = [None, *range(FOLDS)]
    others = lambda k: F.lit(True) if k is None else F.col("fold") != k
    sums = [F.sum(F.when(others(k), F.col("label")).otherwise(0)).alias(f"hits_{k}") for k in left_out]
    sums += [F.count_if(others(k)).alias(f"seen_{k}") for k in left_out]
    counted = materialize(counted.agg(*sums).where("seen_None >= 3"))
    chosen = []
    for k in left_out:
        toxic, total = (sum(r[i] for f, r in rows.items() if f != k) for i in (0, 1))
        hits, seen = F.col(f"hits_{k}"), F.col(f"seen_{k}")
        surplus = hits * F.log((hits + 0.01) / (seen + 0.02) / F.lit((toxic + 0.5) / (total + 1)))
        best = counted.where((seen >= 3) & (2 * hits > seen)).orderBy(surplus.desc(), "term").limit(most_terms).collect()
        chosen.append({row["term"]: i for i, row in enumerate(best)})
    return chosen


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most_rows: int = 6_000, most_terms: int = 256
) -> ToxicityModel:
    """Fits the chain on at most ``most_rows`` labelled documents (see
    ``labelled_texts``) and ``most_terms`` terms.

    The labels say only whether a text is toxic. The first categories grade it:
    ``repeated`` texts are toxic with more different telling words than half of
    the toxic ones, ``dense`` ones have more of them per word. The last model
    decides whether a text is ``toxic``, from its words and from both grades.
    """
    sample = labelled_texts(docs, labels, label_col, most_rows)
    sample = materialize(sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")))
    term_sets = telling_terms(sample, most_terms)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.column_stack([_term_matrix(frame["text"], terms) for terms in term_sets]).astype(np.float32)
            yield pd.DataFrame({"label": frame["label"], "fold": frame["fold"], "values": [row.tobytes() for row in found]})

    rows = sample.mapInPandas(measure, "label int, fold int, values binary").collect()
    cuts = np.cumsum([len(t) + 2 for t in term_sets])
    x = np.frombuffer(b"".join(r["values"] for r in rows), np.float32).reshape(-1, cuts[-1])
    toxic, fold = np.array([r["label"] for r in rows], float), np.array([r["fold"] for r in rows], int)
    order = np.lexsort([*x.T, toxic, fold])  # the rows arrive in any order
    toxic, fold = toxic[order], fold[order]
    x, *unseen_x = np.split(x[order], cuts[:-1], axis=1)
    grades = [toxic * (x[:, c] > np.median(x[toxic > 0, c])) if toxic.any() else toxic for c in (-2, -1)]
    return ToxicityModel(term_sets[0], fit_chain(x, np.column_stack([*grades, toxic]), fold, unseen_x))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct with the probability of each of CATEGORIES. Null and empty
    texts get what the models give to a text without telling words."""

    @F.pandas_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.probabilities(texts), columns=list(CATEGORIES))

    return score(text)
