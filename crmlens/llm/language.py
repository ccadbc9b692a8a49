"""The language of texts, and of the spans of mixed ones: scores of single words,
joined by the cheapest sequence of languages."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.session import materialize

UNKNOWN = "und"
BUCKETS = 1 << 16
LETTERS_AT_ONCE = 1_000_000
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = -1e4
SCRIPT_SHARE = 0.01
SMOOTHING = 0.5

# First code points of the ranges that scripts occupy; each range ends where the
# next one begins. Code points outside the named ones count as Other.
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0250, "Other"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0780, "Other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Other"),
    (0x0B80, "Tamil"),
    (0x0C00, "Other"),
    (0x0E00, "Thai"),
    (0x0E80, "Other"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD7B0, "Other"),
    (0xF900, "Han"),
    (0xFB00, "Other"),
    (0x20000, "Han"),
    (0x323B0, "Other"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))




@dataclass(frozen=True)
class LanguageModel:
    """chances: per n-gram bucket and language the logarithm of how common it is.
    uses: per script and language whether the language is written in it."""

    languages: tuple[str, ...]
    chances: np.ndarray
    uses: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: 2 for letters, 1 for marks on them, else 0; its lower-case
    form, if that is one code point; its script."""
    kinds = np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.int8)
    lower = [chr(c).lower() for c in range(0x110000)]
    lower = np.array([ord(v) if len(v) == 1 else c for c, v in enumerate(lower)], np.uint32)
    begins = [c for c, _ in SCRIPT_RANGES]
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    return kinds, lower, names[np.searchsorted(begins, np.arange(0x110000), side="right") - 1]


class _Text:
    """A text's letters, the word that each belongs to, and where words begin."""

    def __init__(self, text: str | None):
        kinds, lower, scripts = _characters()
        codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        kind = kinds[codes]
        self.lettered = bool((kind == 2).any())
        self.places = np.flatnonzero(kind)
        new = np.ones(len(self.places), bool)
        np.greater(self.places[1:], self.places[:-1] + 1, out=new[1:])
        self.word = np.cumsum(new) - 1
        self.begins = self.places[new]
        self.scripts = scripts[codes[self.begins]]
        self.spelt = np.full(len(codes) + 3, ord(" "), np.uint32)  # blanks around every word
        self.spelt[self.places + 2] = lower[codes[self.places]]

    def grams(self, part: slice) -> Iterator[np.ndarray]:
        """Buckets of the n-grams of two to four characters around each letter."""
        at = self.places[part]
        a, b, c, d = (self.spelt[i:].take(at) for i in range(4))
        pair = b * np.uint32(19349663) ^ c
        triple = pair ^ d * np.uint32(83492791)
        for gram in (pair, triple, triple + a * np.uint32(73856093)):
            yield gram * np.uint32(2654435761) >> np.uint32(16)

    def parts(self) -> Iterator[slice]:
        for i in range(0, len(self.places), LETTERS_AT_ONCE):
            yield slice(i, i + LETTERS_AT_ONCE)


def _word_scores(text: _Text, model: LanguageModel) -> np.ndarray:
    """Per word and language a score, 0 for the likeliest one. Languages that
    aren't written in the word's script are out of the question, unless none is."""
    scores = np.zeros((len(text.begins), len(model.languages)), np.float32)
    for part in text.parts():
        word = text.word[part]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        found = np.zeros((len(word), len(model.languages)), np.float32)
        for gram in text.grams(part):
            found += model.chances.take(gram, axis=0)
        scores[word[first]] += np.add.reduceat(found, first)
    known = model.uses.take(text.scripts, axis=0)
    if not known.all():
        scores[~known & known.any(axis=1, keepdims=True)] += OTHER_SCRIPT
        scores[~known.any(axis=1)] = 0
    return scores - scores.max(axis=1, keepdims=True)


def best_sequence(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word in the sequence with the highest sum of scores,
    less a penalty for each switch (Viterbi)."""
    main = scores.sum(axis=0).argmax()
    # Leaving the main language gains at most what other languages score more.
    gain = np.delete(scores, main, axis=1).max(axis=1, initial=OTHER_SCRIPT) - scores[:, main]
    so_far = np.concatenate([[0.0], np.cumsum(gain, dtype=float)])
    least = np.minimum.accumulate(so_far)
    if max(so_far.max(), so_far[-1] - least[-1], (so_far - least).max() / 2) <= penalty:
        return np.full(len(scores), main)
    best, switched = np.empty(len(scores), np.int16), np.empty(scores.shape, bool)
    total = np.zeros(scores.shape[1])
    for word, own in enumerate(scores):
        best[word] = total.argmax()
        floor = total.max() - penalty
        np.less(total, floor, out=switched[word])
        np.maximum(total, floor, out=total)
        total += own
    path = np.empty(len(scores), int)
    state = total.argmax()
    for word in range(len(scores) - 1, -1, -1):
        path[word] = state
        if switched[word, state]:
            state = best[word]
    return path


def label_text(text: str | None, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> tuple[str, float, list[int], list[str]]:
    """The main language, its share of the letters, and the spans: where each
    begins (in code points) and its language."""
    words = _Text(text)
    if not words.lettered or not model.languages:
        return UNKNOWN, 0.0, [], []
    path = best_sequence(_word_scores(words, model), penalty)
    letters = np.bincount(path[words.word], minlength=len(model.languages))
    first = np.flatnonzero(np.diff(path, prepend=-1))
    main = letters.argmax()
    return model.languages[main], float(letters[main] / letters.sum()), words.begins[first].tolist(), [model.languages[i] for i in path[first]]


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", most_rows: int = 3_000
) -> LanguageModel:
    """Learns every language that ``docs`` name from about ``most_rows`` of its
    documents, or all if there are fewer, chosen by the hash of their ids. Rows
    without text or language teach nothing. The model takes 256 kB a language."""
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(id_col), F.lit(1 << 20)).alias("place")
    )
    bounds = labelled.groupBy("lang").agg((F.lit(most_rows << 20) / F.count("*")).alias("bound"))
    sample = labelled.join(F.broadcast(materialize(bounds)), "lang").where("place < bound")
    rows = sample.select("lang", "text").mapInPandas(_count_grams, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n")).collect()
    languages = tuple(sorted({r[0] for r in rows}))
    counts = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    for lang, feature, n in rows:
        counts[feature, languages.index(lang)] = n
    grams, scripts = counts[:BUCKETS] + SMOOTHING, counts[BUCKETS:]
    # n-grams overlap, so each letter's three count as one
    chances = np.log(grams / grams.sum(axis=0)) / 3
    return LanguageModel(languages, chances.astype(np.float32), scripts >= SCRIPT_SHARE * scripts.sum(axis=0) + 1e-9)


def _count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language how often each n-gram bucket occurs, then how many words are
    written in each script."""
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"]):
            words = _Text(text)
            found = counts.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
            for part in words.parts():
                for grams in words.grams(part):
                    found[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
            found[BUCKETS:] += np.bincount(words.scripts, minlength=len(SCRIPTS))
    for lang, found in counts.items():
        features = np.flatnonzero(found)
        yield pd.DataFrame({"lang": lang, "feature": features, "n": found[features]})


def languages(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """A struct with the main language (``lang``) of a whole text, its share of the
    letters (``score``), and the spans in which languages follow each other:
    where each begins, counted in code points, and its language. Null and texts
    without letters have the language ``und``, a score of 0 and no spans."""

    @F.pandas_udf("lang string, score double, begins array<int>, langs array<string>")
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([label_text(t, model, penalty) for t in texts], columns=["lang", "score", "begins", "langs"])

    return label(text)
