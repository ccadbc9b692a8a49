"""URL filtering: host and path rules, and boosted trees on lexical features
for the URLs that no rule fits."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.llm.boosting import BoostedTrees, fit_trees
from crmlens.session import materialize

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict, allow or block, for a host with its subdomains and the paths
    that start with the rule's path. ``pattern`` is host and path in one."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty for a null url and one without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, LETTERS, LETTERS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host is unknown."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The verdict and pattern of the longest rule that fits, else null. The
    rules are a list kept by hand, hundreds at most."""
    found = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))).otherwise(found)
    return found


def _entropy(text: str) -> float:
    shares = np.array(list(Counter(text).values()), float) / max(1, len(text))
    return float(-(shares * np.log2(shares)).sum())


@dataclass(frozen=True)
class UrlModel:
    """Trees, and per host suffix and first path segment (with a leading slash)
    its share of the sample and of blocked URLs among those that have it."""

    parts: dict[str, tuple[float, float]]
    trees: BoostedTrees


def _parts(url: str) -> tuple[str, str]:
    host, _, path = re.split("[?#]", url.partition("://")[2], maxsplit=1)[0].partition("/")
    return host.rpartition(".")[2].lower(), "/" + path.partition("/")[0]


def lexical_features(urls: pd.Series, parts: dict[str, tuple[float, float]]) -> np.ndarray:
    """Per URL: length, depth, length of the host and number of its dots, digit
    ratio, entropy, number of parameters, length of the last path segment,
    presence of a fragment, and how common and how often blocked its host
    suffix and first segment are."""
    rows = []
    for url in urls:
        url = url or ""
        place, _, fragment = url.partition("#")
        place, _, query = place.partition("?")
        host, _, path = place.partition("://")[2].partition("/")
        segments = [s for s in path.split("/") if s]
        suffix, first = (parts.get(p, (0.0, 0.5)) for p in _parts(url))
        rows.append((
            len(url), len(segments), len(host), host.count("."), sum(map(url.count, "0123456789")) / max(1, len(url)), _entropy(url),
            query.count("&") + bool(query), len(segments[-1]) if segments else 0, bool(fragment), *suffix, *first,
        ))
    return np.array(rows, float).reshape(-1, 13)


def fit_urls(labelled: DataFrame, most_rows: int = 10_000, least_seen: int = 10) -> UrlModel:
    """Fits the trees on at most ``most_rows`` different URLs of ``url`` and
    ``blocked`` (0 or 1), chosen by the hash of the url. Suffixes and segments count as known
    from ``least_seen`` URLs on."""
    different = labelled.where("url is not null").groupBy("url").agg(F.max("blocked").alias("blocked"))
    chosen = different.orderBy(F.xxhash64("url"), "url").limit(most_rows)
    rows = materialize(chosen).collect()  # cut down by Spark's tasks: the driver gets most_rows rows, not as many from each
    urls, y = pd.Series([r["url"] for r in rows], dtype=object), np.array([r["blocked"] for r in rows], float)
    seen = Counter(p for u in urls for p in _parts(u))
    blocked = Counter(p for u, b in zip(urls, y) if b for p in _parts(u))
    parts = {p: (n / len(urls), (blocked[p] + 1) / (n + 2)) for p, n in seen.items() if n >= least_seen}
    return UrlModel(parts, fit_trees(lexical_features(urls, parts), y))


def blocked_chance(url: Column, model: UrlModel) -> Column:
    """The trees' probability that a URL should be blocked; a null url is judged
    as an empty one."""

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        return pd.Series(model.trees.scores(lexical_features(urls, model.parts)))

    return score(url)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], most_rows: int = 10_000) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` (the pattern of the longest
    rule that fits, else null), ``verdict`` (allow or block) and
    ``blocked_chance``.

    A rule decides where one fits. The URLs it decides are the labelled ones
    from which the trees learn to judge the rest: they block a URL whose
    chance is above one half. Where no rule fits any URL nothing is known, and
    all are allowed. Existing columns of these names are replaced.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.withColumns({"host": host, "path": path}).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = ruled.where("_rule is not null").select("url", (F.col("_rule.verdict") == "block").cast("int").alias("blocked"))
    scored = ruled.withColumn("blocked_chance", blocked_chance(F.col("url"), fit_urls(decided, most_rows)))
    guess = F.when(F.col("blocked_chance") > 0.5, "block").otherwise("allow")
    return scored.withColumns({"rule": F.col("_rule.pattern"), "verdict": F.coalesce("_rule.verdict", guess)}).drop("_rule")
