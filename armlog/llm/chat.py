"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` outputs and ``{% for x in y %}``,
``{% if %} / {% elif %} / {% else %}`` and ``{% generation %}`` blocks.  It is parsed
into a tree, parts without variables are folded into constants, and the rest becomes
nested Python closures.  Expressions can only read their variables: names, ``x.field``,
constants, comparisons, ``and``/``or``/``not``, ``+`` and the function ``escape``.
Rendering also records which characters lie inside generation blocks, the ones a model
is trained to produce.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armlog.llm.batches import derive

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")
TEMPLATE = (
    "<s>{% for turn in turns %}<|turn|>{{ escape(turn.role) }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ escape(turn.text) }}{% endgeneration %}"
    "{% else %}{{ escape(turn.text) }}{% endif %}<|end|>{% endfor %}</s>"
)
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%\s*(\w+)(.*?)%\}", re.S)
_OPERATORS: dict[type, Callable[[Any, Any], Any]] = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


def escape(text: str, controls: tuple[str, ...] = CONTROLS) -> str:
    """Break up every control string in ``text``; ``unescape`` restores the text exactly."""
    text = text.replace("\\", "\\\\")
    for c in controls:
        text = text.replace(c, f"{c[0]}\\-{c[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "" if m[1] == "-" else m[1], text, flags=re.S)


class TemplateError(ValueError):
    """A template that can't be parsed or asks for more than templates may do."""


@dataclass
class _Constant:
    value: Any


class _Output:
    """Text rendered so far and the spans of it that lie in generation blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Value = Callable[[dict], Any]
Step = Callable[[dict, _Output], None]


def _expression(node: ast.AST) -> _Constant | Value:
    """A constant where the expression has no variables, else a closure over its parts."""
    match node:
        case ast.Constant(value=value):
            return _Constant(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=inner, attr=field) if not field.startswith("_"):
            return _fold(lambda x: x[field], inner)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _fold(operator.add, left, right)
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _OPERATORS:
            return _fold(_OPERATORS[type(op)], left, right)
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            return _fold(operator.not_, inner)
        case ast.BoolOp(op=ast.And(), values=values):
            return _fold(lambda *x: all(x), *values)
        case ast.BoolOp(op=ast.Or(), values=values):
            return _fold(lambda *x: any(x), *values)
        case ast.Call(func=ast.Name(id="escape"), args=[inner], keywords=[]):
            return _fold(escape, inner)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _fold(apply: Callable[..., Any], *nodes: ast.AST) -> _Constant | Value:
    parts = [_expression(x) for x in nodes]
    if all(isinstance(x, _Constant) for x in parts):
        return _Constant(apply(*(x.value for x in parts)))
    found = [(lambda scope, v=x.value: v) if isinstance(x, _Constant) else x for x in parts]
    return lambda scope: apply(*(x(scope) for x in found))


def _parsed(source: str) -> _Constant | Value:
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def _sequence(parts: list[str | Step]) -> list[str | Step]:
    """Join neighbouring constant texts."""
    out: list[str | Step] = []
    for x in parts:
        if isinstance(x, str) and out and isinstance(out[-1], str):
            out[-1] += x
        elif x != "":
            out.append(x)
    return out


def _run(parts: list[str | Step]) -> Step:
    steps = [(lambda scope, out, text=x: out.add(text)) if isinstance(x, str) else x for x in _sequence(parts)]

    def run(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)

    return run


def _loop(name: str, values: _Constant | Value, body: Step) -> Step:
    def run(scope: dict, out: _Output) -> None:
        for x in values.value if isinstance(values, _Constant) else values(scope):
            body({**scope, name: x}, out)

    return run


def _generation(body: Step) -> Step:
    def run(scope: dict, out: _Output) -> None:
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))

    return run


def _choice(branches: list[tuple[_Constant | Value, list[str | Step]]]) -> list[str | Step]:
    live = []
    for test, parts in branches:
        if isinstance(test, _Constant):
            if test.value:
                live.append((lambda scope: True, parts))
                break
        else:
            live.append((test, parts))
    if live and isinstance(branches[0][0], _Constant) and len(live) == 1 and live[0][1] is branches[0][1]:
        return live[0][1]
    found = [(test, _run(parts)) for test, parts in live]

    def run(scope: dict, out: _Output) -> None:
        for test, body in found:
            if test(scope):
                return body(scope, out)
        return None

    return [run]


class _Parser:
    def __init__(self, source: str) -> None:
        self.tokens: list[tuple[str, str]] = []
        end = 0
        for m in _TAG.finditer(source):
            self.tokens += [("text", source[end : m.start()]), (m[2], m[3]) if m[2] else ("output", m[1])]
            end = m.end()
        self.tokens += [("text", source[end:]), ("", "")]
        self.at = 0

    def block(self, *ends: str) -> tuple[list[str | Step], str, str]:
        """The parts up to one of the tags ``ends``, and that tag."""
        parts: list[str | Step] = []
        while True:
            kind, rest = self.tokens[self.at]
            self.at += 1
            if kind in ends:
                return parts, kind, rest
            if kind == "text":
                parts.append(rest)
            elif kind == "output":
                value = _parsed(rest)
                folded = isinstance(value, _Constant)
                parts.append(str(value.value) if folded else lambda scope, out, v=value: out.add(str(v(scope))))
            elif kind == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+?)\s*", rest, re.S)):
                parts.append(_loop(m[1], _parsed(m[2]), _run(self.block("endfor")[0])))
            elif kind == "generation":
                parts.append(_generation(_run(self.block("endgeneration")[0])))
            elif kind == "if":
                branches, tag = [], "if"
                while tag != "endif":
                    test = _Constant(True) if tag == "else" else _parsed(rest)
                    body, tag, rest = self.block("elif", "else", "endif")
                    branches.append((test, body))
                parts += _choice(branches)
            else:
                raise TemplateError(f"unexpected {kind or 'end of the template'}")


def compile_template(source: str) -> Callable[[list[dict[str, str]]], tuple[str, list[tuple[int, int]]]]:
    """A function from a conversation's turns to its text and the spans of generated text."""
    run = _run(_Parser(source).block("")[0])

    def render(turns: list[dict[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run({"turns": turns}, out)
        return "".join(out.parts), out.spans

    return render


def read_back(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation rendered with ``TEMPLATE``."""
    turns = text.removeprefix("<s>").removesuffix("</s>").split("<|end|>")[:-1]
    found = [x.removeprefix("<|turn|>").split("<|text|>", 1) for x in turns]
    return [(unescape(role), unescape(said)) for role, said in found]


def format_conversations(turns: DataFrame, template: str = TEMPLATE, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its key, the rendered ``formatted`` text and the ``generated`` spans.

    ``turns`` has the key, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, those without one first, equal numbers by role and text; repeated
    rows stay.  A null role or text is an empty one.  A conversation is rendered as one
    string, so one task must be able to hold the longest of them.
    """
    compile_template(template)  # a faulty template fails here, not in a task
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    grouped = turns.groupBy(key).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def start() -> Callable[[pa.RecordBatch], list]:
        render = compile_template(template)

        def compute(batch: pa.RecordBatch) -> list:
            done = [render(x.as_py()) for x in batch["turns"]]
            spans = [[{"start": a, "end": b} for a, b in x] for _, x in done]
            return [
                pa.array([x for x, _ in done], pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ]

        return compute

    return derive(grouped, [key], ["turns"], "formatted string, generated array<struct<start:long,end:long>>", start)


def digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What ``read_back`` and the generated spans recover from each formatted conversation, as lengths and hashes."""
    def start() -> Callable[[pa.RecordBatch], list]:
        def compute(batch: pa.RecordBatch) -> list:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["generated"].to_pylist(), strict=True):
                turns = read_back(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                hashes = [sha256(x.encode()).hexdigest() for x in (whole, loss)]
                rows.append((len(turns), hashes[0], len(loss), hashes[1], len(text)))
            return [pa.array(x) for x in zip(*rows, strict=True)]

        return compute

    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return derive(formatted, [key], ["formatted", "generated"], columns, start)
