"""Document fingerprints: a Merkle tree over sections and paragraphs whose root
tests equality, with branches that show where two texts differ and leaves that
show how far."""

from __future__ import annotations

from base64 import b64decode, b64encode
from difflib import SequenceMatcher
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

SINGLE_WORDS = 32
LONGEST_LEAF = 32
LEAF = np.dtype([("words", "u1"), ("hash", "<u4")])
DIGEST = 16


def _digest(*parts: bytes) -> bytes:
    return blake2b(b"".join(parts), digest_size=DIGEST).digest()


def _leaves(words: list[bytes], single: int) -> np.ndarray:
    """Hash and length of each leaf of a paragraph: the first ``single`` words
    one by one, then runs of about eight words that end where a word's hash
    says so, and so fall into step again after an edit."""
    ends = list(range(1, min(single, len(words)) + 1))
    last = len(ends)
    for i in range(last, len(words)):
        if not crc32(words[i]) & 7 or i + 1 - last == LONGEST_LEAF or i + 1 == len(words):
            last = i + 1
            ends.append(last)
    found = np.empty(len(ends), LEAF)
    found["words"] = np.diff(ends, prepend=0)
    found["hash"] = [crc32(b" ".join(words[a:b])) for a, b in zip([0, *ends], ends)]
    return found


def fingerprint(text: str | None) -> str:
    """The tree of a text: the root's digest, then per section (parted by
    blank lines, shown by ``;``) its digest and per paragraph (a line, shown by
    ``,``) its digest and leaves.

    A paragraph's digest covers its exact text, a section's its paragraphs
    and the root all sections, so equal roots mean equal texts. Null counts
    as empty.
    """
    sections, roots, single = [], [], SINGLE_WORDS
    for section in (text or "").encode().split(b"\n\n"):
        digests, shown = [], []
        for paragraph in section.split(b"\n"):
            words = paragraph.split()
            digests.append(_digest(paragraph))
            shown.append(b64encode(digests[-1] + _leaves(words, single).tobytes()).decode())
            single = max(0, single - len(words))
        roots.append(_digest(*digests))
        sections.append(",".join([b64encode(roots[-1]).decode(), *shown]))
    return _digest(*roots).hex() + ":" + ";".join(sections)


def _sections(tree: str) -> list[list[bytes]]:
    """Per section its digest, then each paragraph's digest and leaves."""
    return [[b64decode(part) for part in section.split(",")] for section in tree.partition(":")[2].split(";")]


def _read_leaves(tree: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct leaves, as hash and length in one number, and how often each occurs."""
    leaves = np.frombuffer(b"".join(part[DIGEST:] for section in _sections(tree) for part in section), LEAF)
    return np.unique(leaves["hash"].astype(np.int64) << 8 | leaves["words"], return_counts=True)


def likeness(a: str, b: str) -> float:
    """Share of the words of two fingerprinted texts that lie in common leaves:
    1 for equal texts, 0 for texts without a common leaf."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    (x, many_x), (y, many_y) = _read_leaves(a), _read_leaves(b)
    total = int(((x & 255) * many_x).sum() + ((y & 255) * many_y).sum())
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return 2 * int(((both & 255) * np.minimum(many_x[i], many_y[j])).sum()) / total if total else 0.0


def _differing(a: list, b: list) -> list[tuple[int, int, int, int]]:
    """The ranges of two lists between their common runs."""
    return [places for tag, *places in SequenceMatcher(None, a, b, autojunk=False).get_opcodes() if tag != "equal"]


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of the second text where it departs
    from the first: those that are new, edited, moved or begin another section,
    and the one that follows a gap (at the end, the number after the last).

    Only sections whose digests differ are looked into.
    """
    old, new = _sections(a), _sections(b)
    paragraphs = lambda sections: [(part[:DIGEST], i == 0) for section in sections for i, part in enumerate(section[1:])]
    found = set()
    for i, j, k, l in _differing([s[0] for s in old], [s[0] for s in new]):
        before = sum(len(s) - 1 for s in new[:k])
        for _, _, first, end in _differing(paragraphs(old[i:j]), paragraphs(new[k:l])):
            found.update(range(before + first, before + max(end, first + 1)))
    return sorted(found)


@F.pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint)


@F.pandas_udf(DoubleType())
def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)


def fingerprints(text: Column) -> Column:
    """``fingerprint`` of a text column; a null text has that of an empty one."""
    return _fingerprints(F.coalesce(text, F.lit("")))


def likenesses(a: Column, b: Column) -> Column:
    """``likeness`` of two columns of fingerprints; neither may be null."""
    return _likenesses(a, b)
