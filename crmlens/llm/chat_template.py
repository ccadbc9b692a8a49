"""Chat formatting: a small sandboxed template language, compiled to closures
that render conversations and mark what a model learns to generate.

Templates hold text, ``{{ expression }}`` and the statements ``for x in y``,
``if``/``elif``/``else``, ``set x = y`` and ``generation``, each closed by its
``end``. Expressions know strings, whole numbers, true, false and none,
``x.key`` and ``x['key']`` on the given data, ``== != in + and or not``,
brackets, and the filters ``trim``, ``upper``, ``lower`` and ``escape``. There are no
calls and no Python attributes. What the data lack is an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "\u2060"  # word joiner: invisible and rare
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS = (
    "{% for turn in messages %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()\[\]]))")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.S)
_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Breaks every control string in a text with a mark after its first
    character; marks that the text has are doubled."""
    return _CONTROL.sub(lambda m: m[0] + MARK, text.replace(MARK, MARK * 2))


def unescape(text: str) -> str:
    return re.sub(f"{MARK}({MARK}?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "escape": escape}
OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _shown(a) + _shown(b),
    "in": lambda a, b: a in b,
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "get": lambda a, b: a.get(b, "") if isinstance(a, dict) else a[b] if isinstance(a, list) and isinstance(b, int) and b < len(a) else "",
}


class TemplateError(ValueError):
    """The template is not in the language."""


@dataclass(frozen=True)
class Node:
    """A syntax tree node: const, name, an operator or a filter for
    expressions; text, output, for, if, set, generation or block for statements."""

    kind: str
    value: Any = None
    parts: tuple["Node", ...] = ()


@dataclass
class Output:
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Recursive descent over one expression's tokens."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()

    def _accept(self, *words: str) -> str | None:
        if self.tokens and (word := self.tokens[0][2] or self.tokens[0][3]) in words:
            self.tokens.pop(0)
            return word
        return None

    def _expect(self, word: str) -> None:
        if not self._accept(word):
            raise TemplateError(f"{word!r} is missing")

    def whole(self) -> Node:
        node = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]}")
        return node

    def _either(self) -> Node:
        node = self._both()
        while self._accept("or"):
            node = Node("or", parts=(node, self._both()))
        return node

    def _both(self) -> Node:
        node = self._negated()
        while self._accept("and"):
            node = Node("and", parts=(node, self._negated()))
        return node

    def _negated(self) -> Node:
        if self._accept("not"):
            return Node("not", parts=(self._negated(),))
        node = self._sum()
        while word := self._accept("==", "!=", "in"):
            node = Node(word, parts=(node, self._sum()))
        return node

    def _sum(self) -> Node:
        node = self._filtered()
        while self._accept("+"):
            node = Node("+", parts=(node, self._filtered()))
        return node

    def _filtered(self) -> Node:
        node = self._value()
        while self._accept("|"):
            name = self._name()
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            node = Node("filter", name, (node,))
        return node

    def _name(self) -> str:
        if not self.tokens or not self.tokens[0][2]:
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[2]

    def _value(self) -> Node:
        if self._accept("("):
            node = self._either()
            self._expect(")")
        elif self.tokens and self.tokens[0][0]:
            node = Node("const", self.tokens.pop(0)[0][1:-1])
        elif self.tokens and self.tokens[0][1]:
            node = Node("const", int(self.tokens.pop(0)[1]))
        else:
            name = self._name()
            fixed = {"true": True, "false": False, "none": None}
            node = Node("const", fixed[name]) if name in fixed else Node("name", name)
        while mark := self._accept(".", "["):
            if mark == ".":
                node = Node("get", parts=(node, Node("const", self._name())))
            else:
                node = Node("get", parts=(node, self._either()))
                self._expect("]")
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces = iter(_TAG.split(template))
    tree, end = _block(pieces)
    if end:
        raise TemplateError(f"unexpected {end!r}")
    return tree


def _block(pieces: Iterator[str]) -> tuple[Node, str]:
    """Statements up to the end or a tag that closes or continues the block."""
    found: list[Node] = []
    for piece in pieces:
        if piece.startswith("{{"):
            found.append(Node("output", parts=(_Expression(piece[2:-2]).whole(),)))
        elif not piece.startswith("{%"):
            found.append(Node("text", piece))
        else:
            tag = piece[2:-2].strip()
            word, _, rest = tag.partition(" ")
            if word in ("endfor", "endif", "endgeneration", "elif", "else"):
                return Node("block", parts=tuple(found)), tag
            found.append(_statement(word, rest, pieces))
    return Node("block", parts=tuple(found)), ""


def _statement(word: str, rest: str, pieces: Iterator[str]) -> Node:
    if word == "set":
        name, _, value = rest.partition("=")
        return Node("set", name.strip(), (_Expression(value).whole(),))
    if word == "if":
        body, end = _block(pieces)
        parts = [_Expression(rest).whole(), body]
        if end.startswith("elif "):
            return Node("if", parts=(*parts, Node("block", parts=(_statement("if", end[5:], pieces),))))
        if end == "else":
            other, end = _block(pieces)
            parts.append(other)
        _closed(end, "endif")
        return Node("if", parts=tuple(parts))
    if word == "for":
        name, _, source = rest.partition(" in ")
        body, end = _block(pieces)
        _closed(end, "endfor")
        return Node("for", name.strip(), (_Expression(source).whole(), body))
    if word == "generation":
        body, end = _block(pieces)
        _closed(end, "endgeneration")
        return Node("generation", parts=(body,))
    raise TemplateError(f"no statement {word!r}")


def _closed(end: str, wanted: str) -> None:
    if end != wanted:
        raise TemplateError(f"{wanted!r} is missing")


def fold(node: Node) -> Node:
    """The tree with constant expressions worked out, decided branches chosen
    and neighbouring texts joined."""
    parts = tuple(map(fold, node.parts))
    constant = [p.kind == "const" for p in parts]
    if (node.kind in OPERATORS or node.kind == "filter") and all(constant):
        return Node("const", _expression(Node(node.kind, node.value, parts))({}))
    if node.kind == "output" and constant[0]:
        return Node("text", _shown(parts[0].value))
    if node.kind == "if" and constant[0]:
        return parts[1] if parts[0].value else parts[2] if len(parts) > 2 else Node("block")
    if node.kind != "block":
        return Node(node.kind, node.value, parts)
    joined: list[Node] = []
    for part in (q for p in parts for q in (p.parts if p.kind == "block" else (p,))):
        if part.kind == "text" and joined and joined[-1].kind == "text":
            joined[-1] = Node("text", joined[-1].value + part.value)
        elif part != Node("text", ""):
            joined.append(part)
    return Node("block", parts=tuple(joined))


def _expression(node: Node) -> Callable[[dict], Any]:
    if node.kind == "const":
        return lambda names, value=node.value: value
    if node.kind == "name":
        return lambda names, name=node.value: names.get(name, "")
    first = _expression(node.parts[0])
    if node.kind == "filter":
        change = FILTERS[node.value]
        return lambda names: change(_shown(first(names)))
    if node.kind == "not":
        return lambda names: not first(names)
    second = _expression(node.parts[1])
    if node.kind == "and":
        return lambda names: first(names) and second(names)
    if node.kind == "or":
        return lambda names: first(names) or second(names)
    work = OPERATORS[node.kind]
    return lambda names: work(first(names), second(names))


def _closure(node: Node) -> Callable[[dict, Output], None]:
    if node.kind == "text":
        return lambda names, out, text=node.value: out.write(text)
    if node.kind == "block":
        steps = [_closure(p) for p in node.parts]

        def block(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)

        return block
    if node.kind == "generation":
        body = _closure(node.parts[0])

        def generation(names: dict, out: Output) -> None:
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))

        return generation
    value = _expression(node.parts[0])
    if node.kind == "output":
        return lambda names, out: out.write(_shown(value(names)))
    if node.kind == "set":
        return lambda names, out, name=node.value: names.__setitem__(name, value(names))
    bodies = [_closure(p) for p in node.parts[1:]]
    if node.kind == "if":

        def branch(names: dict, out: Output) -> None:
            if value(names):
                bodies[0](names, out)
            elif len(bodies) > 1:
                bodies[1](names, out)

        return branch

    def loop(names: dict, out: Output) -> None:
        items = list(value(names) or ())
        for i, item in enumerate(items):
            place = {"index0": i, "index": i + 1, "first": i == 0, "last": i == len(items) - 1}
            bodies[0]({**names, node.value: item, "loop": place}, out)

    return loop


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's data (as keyword arguments) that gives the
    text and the spans of its generated parts, in characters."""
    body = _closure(fold(parse(template)))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(names, out)
        return "".join(out.pieces), out.spans

    return render


def read_turns(formatted: str, spans: list[tuple[int, int]]) -> tuple[list[tuple[str, str]], str]:
    """The turns (role, text) of a conversation that the template TURNS has
    formatted, and all text under its loss spans."""
    turns = [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
    return turns, "".join(unescape(formatted[a:b]) for a, b in spans)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` (text) and ``loss_spans``
    (array of start and end characters), from rows of conv_id, turn, role and
    text in the order of turn.

    Turns with equal numbers are ordered by role and text; repeated rows are
    repeated turns; a null turn comes first, a null role or text is empty and
    rows with a null conv_id form one conversation. Other columns are ignored.
    A conversation is one text and so must fit into a task.
    """
    rows = turns.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row")
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("messages"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = compile_template(template)
        for batch in batches:
            done = [draw(messages=m) for m in batch.column("messages").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(spans, _SPANS)],
                names=["conv_id", "formatted", "loss_spans"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(render, f"conv_id {kind}, formatted string, loss_spans array<struct<start:long,end:long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The formatted conversations with ``turns`` (array of role and text) and
    ``loss_text``, both read back from the formatted text and its spans."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            spans = [[(s["start"], s["end"]) for s in row] for row in batch.column("loss_spans").to_pylist()]
            done = [read_turns(t, s) for t, s in zip(batch.column("formatted").to_pylist(), spans)]
            turns = pa.array([[{"role": r, "text": t} for r, t in turns] for turns, _ in done], kind)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, turns, pa.array([loss for _, loss in done], pa.string())],
                names=[*batch.schema.names, "turns", "loss_text"],
            )

    known = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema)
    return formatted.mapInArrow(read, f"{known}, turns array<struct<role:string,text:string>>, loss_text string")
