"""Byte-level BPE encoding and decoding with vocabularies in the tokenizer
JSON format. Words that share a prefix share the work on it."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BREAK = regex.compile(r"(?<=\S)(?=\s)")
CHARS_AT_ONCE = 400_000
WORDS_KEPT = 120_000
NODES_KEPT = 400_000
LONG_WORD = 100
ROWS_AT_ONCE = 256


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable
    Latin-1 characters for themselves, the other bytes from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _shared_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two words share at their beginning."""
    most = min(len(a), len(b))
    differing = int.from_bytes(a[:most], "big") ^ int.from_bytes(b[:most], "big")
    return most - (differing.bit_length() + 7 >> 3)


class BytePairCodec:
    """Encodes and decodes texts as the file's tokenizer does, without adding
    special tokens; special tokens inside a text keep their own ids."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        byte_of = _printable_bytes()
        raw = lambda token: bytes(byte_of[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {raw(token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        self.id_of = vocab
        bytes_of = {i: token for token, i in vocab.items()} | {i: t.encode() for t, i in added.items()}
        # the tokens' bytes one after the other, where each begins and its
        # length; an empty one stands at the end for ids that don't exist
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of, default=-1) + 2)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = self.lengths.cumsum() - self.lengths
        self.length_of = self.lengths.tolist()
        # matcher states: the longest end of what was read that starts a token
        self.starts = {token[:n] for token in vocab for n in range(len(token) + 1)}
        self.states: dict[bytes, int] = {b"": 0}
        self.read = [b""]
        self.next: dict[int, int] = {}
        self.endings: list[list[tuple[int, int]]] = [[]]
        self.added = added
        self.special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        # rank of each merge, and for each merged token its rank and halves
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(raw, pair.split(" ") if isinstance(pair, str) else pair)
            a, b = vocab[left], vocab[right]
            self.rank[a, b] = rank
            self.made.setdefault(vocab[left + right], (rank, a, b))
        self.fits: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self._clear_trie()

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the joined bytes of two tokens gives just these two.

        Goes back through the merges that made them, latest first, and looks
        at each pair of parts that met at the border: it must not have been
        mergeable before one of its parts was merged away. Equal merges go
        from left to right, so at equal rank the left one comes first.
        """
        left, right, left_ends, right_ends = a, b, float("inf"), float("inf")
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_ends and rank <= right_ends:
                fits = False
                break
            of_left, of_right = self.made.get(left), self.made.get(right)
            if of_left is None and of_right is None:
                fits = True
                break
            if of_right is None or of_left is not None and of_left[0] > of_right[0]:
                left_ends, left = of_left[0], of_left[2]
            else:
                right_ends, right = of_right[0], of_right[1]
        self.fits[a << 32 | b] = fits
        return fits

    def _step(self, state: int, byte: int) -> int:
        """The matcher's state after one more byte; new states get the tokens
        that end there, longest first."""
        read = self.read[state] + bytes((byte,))
        while read not in self.starts:
            read = read[1:]
        after = self.states.setdefault(read, len(self.read))
        if after == len(self.read):
            self.read.append(read)
            ends = ((self.id_of.get(read[i:]), len(read) - i) for i in range(len(read)))
            self.endings.append([e for e in ends if e[0] is not None])
        self.next[state << 8 | byte] = after
        return after

    def _clear_trie(self) -> None:
        """An empty trie: its nodes are numbered from the root, 0, and each has
        the last token of the encoding of its prefix and the matcher's state."""
        self.below: dict[int, int] = {}
        self.last, self.at = [-1], [0]

    def _last_token(self, state: int, end: int, last: Sequence[int]) -> int:
        """The last token of the encoding of the first ``end`` bytes: of the tokens
        that end there, the one that stays apart from the last token before it."""
        for token, size in self.endings[state]:
            if size == end:
                return token
            before = last[end - size]
            fits = self.fits.get(before << 32 | token)
            if fits or fits is None and self._stay_apart(before, token):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def _learn(self, words: Iterable[str]) -> None:
        """Encodes new words: inserts them into the trie in sorted order, which
        visits it depth first. Each word goes on from where it leaves the path of
        the one before, follows the nodes that it shares with others and adds its
        own, whose last tokens follow from those above them. So a prefix that
        words share is worked out once. Very long words stay out of it."""
        path, last, before = [0], [-1], b""
        find, last_of = self.below.get, self.last
        for word in sorted(words):
            raw = word.encode()
            if len(raw) > LONG_WORD:
                self.words[word] = self._encode_long(raw)
                continue
            if len(self.last) > NODES_KEPT:
                self._clear_trie()
                before, find, last_of = b"", self.below.get, self.last
            shared = _shared_prefix(before, raw)
            del path[shared + 1 :], last[shared + 1 :]
            node = path[-1]
            for byte in raw[shared:]:
                key = node << 8 | byte
                node = find(key) or self._add(key, last)
                path.append(node)
                last.append(last_of[node])
            self.words[word] = self._collect(last)
            before = raw

    def _add(self, key: int, last: list[int]) -> int:
        """A new node below another one, given the last tokens down to that."""
        state = self.at[key >> 8] << 8 | key & 255
        after = self.next.get(state)
        if after is None:
            after = self._step(state >> 8, key & 255)
        node = self.below[key] = len(self.last)
        self.last.append(self._last_token(after, len(last), last))
        self.at.append(after)
        return node

    def _encode_long(self, raw: bytes) -> bytes:
        last, state = array("i", [-1]), 0
        for byte in raw:
            state = self._step(state, byte)
            last.append(self._last_token(state, len(last), last))
        return self._collect(last)

    def _collect(self, last: Sequence[int]) -> bytes:
        """The tokens of a word, followed back from the last one, as the bytes of
        32-bit numbers."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= self.length_of[last[end]]
        found.reverse()
        return array("i", found).tobytes()

    def _split(self, text: str) -> Iterator[list[str] | tuple[int]]:
        """The text's words in lists, and the ids of its special tokens between
        them. A long text is split in parts that end before white space, where
        words always end."""
        at = 0
        for found in self.special.finditer(text) if self.special else ():
            yield from self._split_plain(text[at : found.start()])
            yield (self.added[found[0]],)
            at = found.end()
        yield from self._split_plain(text[at:] if at else text)

    @staticmethod
    def _split_plain(text: str) -> Iterator[list[str]]:
        at = 0
        while at < len(text):
            cut = BREAK.search(text, at + CHARS_AT_ONCE)
            end = cut.start() if cut else len(text)
            yield SPLIT.findall(text[at:end])
            at = end

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; none for null.

        Texts are taken together up to CHARS_AT_ONCE characters, so that
        their new words share one trie; the ids of a longer text are put
        together from those of its parts.
        """
        done: list[np.ndarray] = []
        parts: list = []  # split parts that wait for their new words; None ends a text
        chars = 0
        for text in texts:
            for part in self._split(text or ""):
                parts.append(part)
                chars += sum(map(len, part)) if type(part) is list else 1
                if chars >= CHARS_AT_ONCE:
                    yield from self._finish(parts, done)
                    chars = 0
            parts.append(None)
        yield from self._finish(parts, done)

    def _finish(self, parts: list, done: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Encodes the waiting parts; yields the texts that they complete and
        leaves the ids of an unfinished one in ``done``."""
        if len(self.words) > WORDS_KEPT:
            self.older_words, self.words = self.words, {}
        if len(self.fits) > NODES_KEPT:
            self.fits.clear()
        new = set().union(*(p for p in parts if type(p) is list)).difference(self.words)
        again = new.intersection(self.older_words)
        self.words.update((word, self.older_words[word]) for word in again)
        self._learn(new - again)
        for part in parts:
            if part is None:
                yield np.concatenate(done) if done else np.empty(0, np.int32)
                done.clear()
            elif type(part) is list:
                done.append(np.frombuffer(b"".join(map(self.words.__getitem__, part)), np.int32))
            else:
                done.append(np.array(part, np.int32))
        parts.clear()

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD, and
        ids that the vocabulary lacks are left out."""
        ids = np.asarray(ids, np.int64)
        ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, len(self.lengths) - 1)
        lengths = self.lengths[ids]
        ends = lengths.cumsum()
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[ids] - ends + lengths, lengths)
        return self.token_bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer JSON file, to pass to the functions below."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def decoded(ids: Column, tokenizer_json: str) -> Column:
    """The text of a column of token ids; empty for null."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        codec = _codec(tokenizer_json)
        return pd.Series(["" if r is None else codec.decode(r) for r in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_json: str, text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """The documents with ``n_tokens`` (long) and ``token_ids`` (array of int) in
    place of their text, and with the text decoded from the ids if a name is
    given for it.

    Null and empty texts have no tokens. Other columns are kept, but for those
    that have the name of a new one. A task holds the tokens of ROWS_AT_ONCE
    documents at a time.
    """
    new = [StructField("n_tokens", LongType()), StructField("token_ids", ArrayType(IntegerType()))]
    new += [StructField(decoded_col, StringType())] if decoded_col else []
    kept = [f for f in docs.schema if f.name not in (text_col, *(n.name for n in new))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_json)
        for part in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids = list(codec.encode_all(part.column(text_col).to_pylist()))
            sizes = np.array([len(i) for i in ids], np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()), pa.int32()), pa.array(np.concatenate(ids)))
            columns = [*(part.column(f.name) for f in kept), pa.array(sizes), lists]
            if decoded_col:
                columns.append(pa.array(map(codec.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in (*kept, *new)])

    return docs.mapInArrow(encode, StructType([*kept, *new]))
