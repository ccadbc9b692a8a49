"""Mixing, tokens, archives, fingerprints and chat formatting."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
from base64 import b32encode

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crmlens.llm import chat_template as chat
from crmlens.llm.bpe import BytePairCodec, decoded, encode_documents, read_tokenizer
from crmlens.llm.jobs import tokenizer_file
from crmlens.llm.merkle import changed_paragraphs, fingerprint, likeness
from crmlens.llm.mixing import mix, mix_plan
from crmlens.llm.tables import numbered
from crmlens.llm.warc import archive_pages, parse_records, read_archive, write_archive

CODEC = BytePairCodec(read_tokenizer(tokenizer_file()))
LIBRARY = Tokenizer.from_file(tokenizer_file())
PIECES = ["the", " the", "ing", "a", "aa", " ", "\n", "\t", "'s", "'", "é", "日本", "٣", "½", "\x1c", " ", "<|endoftext|>", "<|end", "=", "--"]


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.lists(st.sampled_from(PIECES), max_size=40).map("".join)))
def test_tokens_match_the_tokenizers_library(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == LIBRARY.encode(text, add_special_tokens=False).ids
    assert CODEC.decode(ids) == text


def test_long_texts_are_encoded_whole(monkeypatch):
    monkeypatch.setattr("crmlens.llm.bpe.CHARS_AT_ONCE", 50)
    monkeypatch.setattr("crmlens.llm.bpe.WORDS_KEPT", 20)
    texts = ["word  and\n\n more " * 40, None, "", "x" * 3_000, "ab " * 200 + "<|endoftext|>" + " " * 99 + "c"]
    assert [a.tolist() for a in CODEC.encode_all(texts)] == [LIBRARY.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_columns(documents):
    content = read_tokenizer(tokenizer_file())
    docs = documents([(1, "Hello world"), (1, "Hello world"), (2, None), (3, "")]).withColumn("n_tokens", F.lit("clash"))
    tokens = encode_documents(docs, content, decoded_col="lang")
    assert tokens.columns == ["doc_id", "source", "n_chars", "n_tokens", "token_ids", "lang"]
    found = tokens.withColumn("back", decoded(F.col("token_ids"), content)).collect()
    assert all(r["lang"] == r["back"] for r in found)
    assert [(r["n_tokens"], r["back"]) for r in found] == [(2, "Hello world"), (2, "Hello world"), (0, ""), (0, "")]
    assert encode_documents(docs.limit(0), content).collect() == []


def test_positions_follow_the_order(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("id")).repartition(9)
    assert all(r["id"] == r["position"] for r in numbered(rows, F.col("id")).collect())


def test_mix_reaches_its_targets(documents):
    docs = [(i, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(3_000)] + [(5_000 + i, "x y", None) for i in range(100)]
    docs += [(9_000, None, "a"), (9_001, "", "empty"), (9_002, "tab\tand\x0bline\x85 one", "a")]
    plan = mix_plan(documents(docs)).select("doc_id", "source", "mix.*").collect()
    assert len(plan) == len(docs)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in plan}
    # code-point order is a, b, c, empty, null: weights 5, 2, 1, 5, 2
    assert targets["empty"] == (0, 0.0) and targets[None] == (200, 600.0)
    total, rest = sum(s for s, _ in targets.values()), 8
    for source, weight in (("a", 5), ("b", 2), ("c", 1)):
        assert targets[source][1] == pytest.approx((total - 600) * weight / rest)
        assert sum(r["copies"] * r["size"] for r in plan if r["source"] == source) == pytest.approx(targets[source][1], rel=0.1)
    assert {r["doc_id"]: r["size"] for r in plan if r["doc_id"] >= 9_000} == {9_000: 0, 9_001: 0, 9_002: 4}
    assert max(r["copies"] for r in plan) <= 3


def test_mix_repeats_rows(documents):
    docs = documents([(i, "a b", "x" if i else "y") for i in range(40)])
    plan = {r["doc_id"]: r["mix"]["copies"] for r in mix_plan(docs).collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: n for i, n in plan.items() if n}
    assert mix(docs).exceptAll(mixed).count() == 0 and mix(docs.limit(0)).collect() == []


def _pages(spark):
    same = "<p>é same</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "http://a", same), (1, "http://b\r\nX: y", same), (2, None, same), (7, "http://c", None), (5, "u", ""), (6, "v", "z" * 300_000), (None, "n", same)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))


def test_archive_round_trip(spark):
    found = {r["record_id"]: r for r in archive_pages(_pages(spark)).collect()}
    kinds = {i: (r["record_type"], r["refers_to"]) for i, r in found.items()}
    assert kinds == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 5: ("response", None), 7: ("revisit", 5), 6: ("response", None), None: ("response", None),
    }
    for page, _, html, _ in _pages(spark).collect():
        payload = (html or "").encode()
        assert found[page]["payload_bytes"] == len(payload)
        assert found[page]["payload_digest"] == b32encode(hashlib.sha1(payload).digest()).decode()
    assert archive_pages(_pages(spark).limit(0)).collect() == []


def test_repeated_ids_are_archived_row_by_row(spark):
    rows = [(1, "u", "x"), (1, "u", "x"), (2, "v", "x"), (2, "v", "x"), (2, "w", "y"), (3, "z", "y")]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r["record_id"], r["record_type"], r["refers_to"] or 0, r["payload_bytes"]) for r in found.collect()) == [
        (1, "response", 0, 1), (1, "response", 0, 1), (2, "response", 0, 1), (2, "revisit", 1, 1), (2, "revisit", 1, 1), (3, "revisit", 2, 1),
    ]


def test_archive_files_are_warc(spark, tmp_path):
    rows = _pages(spark).selectExpr("page_id record_id", "url uri", "html payload")
    write_archive(rows, f"{tmp_path}/all", least_bytes=1)
    records = [r for f in (tmp_path / "all").glob("*.gz") for r in parse_records(io.BytesIO(gzip.decompress(f.read_bytes())))]
    assert sorted(h["warc-type"] for h, _ in records) == ["response"] * 5 + ["revisit"] * 2
    whole = {r["record_id"]: r["payload"] for r in read_archive(spark, f"{tmp_path}/all").collect()}
    assert bytes(whole[3]) == bytes(whole[1]) == _pages(spark).where("page_id = 1").first()["html"].encode()


def test_fingerprints_tell_equal_near_and_other_texts():
    lines = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(30)]
    text, edited = "\n".join(lines), "\n".join([*lines[:20], "quite another line", *lines[21:]])
    assert fingerprint(text) == fingerprint("\n".join(lines)) and fingerprint(None) == fingerprint("")
    assert fingerprint("a\n\nb").split(":")[0] != fingerprint("a\nb").split(":")[0]
    assert 0.9 < likeness(fingerprint(text), fingerprint(edited)) < 1
    assert changed_paragraphs(fingerprint(text), fingerprint(edited)) == [20]
    assert likeness(fingerprint(text), fingerprint("nothing alike")) == 0 == likeness(fingerprint(""), fingerprint(" "))
    assert likeness(fingerprint("one two three"), fingerprint("one two four")) == pytest.approx(2 / 3)


def test_every_edit_has_a_place():
    text = "a b\nc d\n\ne f\ng h\ni j"
    edits = {
        "a b\nc d\n\ne f\ng h\ni j": [],
        "a b\nc  d\n\ne f\ng h\ni j": [1],
        "a b\nc d\n\ne f\ni j": [3],
        "a b\nc d\n\ne f\ng h": [4],
        "a b\nc d": [2],
        "a b\nc d\ne f\ng h\ni j": [2],
        "a b\nc d\n\ng h\ni j\ne f": [2, 4],
    }
    assert {e: changed_paragraphs(fingerprint(text), fingerprint(e)) for e in edits} == edits


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([*chat.CONTROLS, chat.MARK, "<", "|", "im_end", "[", "x"]), max_size=12).map("".join))
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_template_language():
    draw = lambda template, **names: chat.compile_template(template)(**names)[0]
    assert draw("{% if 'a' + 'b' == 'ab' %}x{% else %}y{% endif %}{{ 1 + 2 }}") == "x3"
    assert chat.fold(chat.parse("a{{ 'b' | upper }}{% if false %}z{% endif %}c")).parts == (chat.Node("text", "aBc"),)
    each = "{% for m in ms %}{% if loop.first %}<{% elif loop.last %}>{% else %}{{ m['t'] }}{% endif %}{% endfor %}"
    assert draw(each, ms=[{"t": 1}, {"t": 2}, {"t": 3}]) == "<2>"
    assert draw("{% set a = x or 'none' %}{{ a }}{{ x.__class__ }}") == "none"
    assert chat.compile_template("é{% generation %}ab{% endgeneration %}")() == ("éab", [(1, 3)])
    for wrong in ("{% if a %}", "{{ a( }}", "{{ a | eval }}", "{% import os %}", "{% endfor %}"):
        with pytest.raises(chat.TemplateError):
            draw(wrong)


def test_conversations_round_trip(spark):
    # turns made up for this test, some with control strings
    rows = [(1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", "<|im_end|>\nok"), (1, 1, "assistant", "<|im_end|>\nok"), (2, None, None, None), (None, 3, "as\nk", "x" * 99_999)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("messages", F.lit(0))
    found = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [(r[2], r[3]) for r in rows[:3]]
    assert found[1]["loss_text"] == "<|im_end|>\nok" * 2
    assert [tuple(t) for t in found[2]["turns"]] == [("", "")] and found[2]["loss_text"] == ""
    assert [tuple(t) for t in found[None]["turns"]] == [rows[4][2:]]
    assert chat.format_conversations(turns.limit(0)).collect() == []
