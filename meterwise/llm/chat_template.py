r"""Format conversations with a small, safe template language.

A template is text with ``{{ expression }}``, ``{% for x in list %}``,
``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}``, which
marks what the model is to learn to write.  Expressions have names, fields
(``message.role``), literals, comparisons, ``and`` / ``or`` / ``not``, ``+``, the
conditional ``a if b else c`` and filters (``text | escape``).  There are no calls
and no access to Python objects, so templates from elsewhere are safe to run.

``compile_template`` parses a template into a tree, works out what is constant and
turns the rest into Python closures.  They read the messages one at a time and
yield text as they go, so a conversation may be of any length.

``escape`` keeps texts from faking control strings: it puts a backslash behind
the first character of ``<|``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``
(one more, if there are some already), and ``unescape`` takes it away again.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Marks each turn's role, text and end; assistant texts are to be learned.
TURNS = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)

_ESCAPE = re.compile(r"<\\*(?=\||/?s>)|\[\\*(?=/?INST\])")
_UNESCAPE = re.compile(r"(<\\*)\\(?=\||/?s>)|(\[\\*)\\(?=/?INST\])")

#: Characters after which a long conversation's text continues in another row.
PART_CHARS = 1 << 22


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(lambda m: m[1] or m[2], text)


class TemplateError(ValueError):
    """The template is malformed or uses something that the language lacks."""


@dataclass
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object


Expression = Constant | Callable[[dict], object]
#: Text and whether it lies in a generation block; None ends a message.
Piece = tuple[str, bool] | None
Block = Callable[[dict, bool], Iterator[Piece]]

_FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
_COMPARISONS = {ast.Eq: operator.eq, ast.NotEq: operator.ne}


def _value(x: Expression, scope: dict) -> object:
    return x.value if isinstance(x, Constant) else x(scope)


def _apply(f: Callable, *args: Expression) -> Expression:
    """``f`` over the arguments' values: at once if all of them are constant."""
    if all(isinstance(a, Constant) for a in args):
        return Constant(f(*(a.value for a in args)))
    return lambda scope: f(*(_value(a, scope) for a in args))


def _field(owner: object, name: str) -> object:
    if not isinstance(owner, dict):
        raise TemplateError(f"no field {name!r} in a value that isn't a record")
    return owner.get(name)


def _choose(test: Expression, yes: Expression, no: Expression) -> Expression:
    if isinstance(test, Constant):
        return yes if test.value else no
    return lambda scope: _value(yes if test(scope) else no, scope)


def _expression(node: ast.expr) -> Expression:
    match node:
        case ast.Constant(value=str() | int() | None):
            return Constant(node.value)
        case ast.Name(id=name):
            return lambda scope: scope.get(name)
        case ast.Attribute(value=owner, attr=name):
            return _apply(lambda x: _field(x, name), _expression(owner))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARISONS:
            return _apply(_COMPARISONS[type(op)], _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=x):
            return _apply(operator.not_, _expression(x))
        case ast.BoolOp(op=op, values=[first, *rest]):
            left = _expression(first)
            for right in map(_expression, rest):
                left = _choose(left, right, left) if isinstance(op, ast.And) else _choose(left, left, right)
            return left
        case ast.IfExp(test=test, body=yes, orelse=no):
            return _choose(*map(_expression, (test, yes, no)))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _apply(operator.add, _expression(left), _expression(right))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in _FILTERS:
            return _apply(lambda x: _FILTERS[name](_text(x)), _expression(left))
    raise TemplateError(f"not part of the template language: {ast.unparse(node)}")


def _parse(source: str) -> Expression:
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as e:
        raise TemplateError(f"can't read the expression {source.strip()!r}") from e


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _write(x: Expression) -> Block:
    def run(scope: dict, learned: bool) -> Iterator[Piece]:
        yield _text(_value(x, scope)), learned
    return run


def _sequence(parts: list[Block | str]) -> Block:
    """Run the parts in turn; neighbouring fixed texts become one."""
    steps: list[Block] = []
    for fixed, group in groupby(parts, lambda p: isinstance(p, str)):
        steps += [_write(Constant("".join(group)))] if fixed else list(group)

    def run(scope: dict, learned: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope, learned)
    return run


def _loop(name: str, items: Expression, body: Block) -> Block:
    def run(scope: dict, learned: bool) -> Iterator[Piece]:
        for i, item in enumerate(_value(items, scope) or ()):
            yield from body({**scope, name: item, "loop": {"first": i == 0, "index": i + 1}}, learned)
            yield None
    return run


def _branch(test: Expression, yes: Block, no: Block) -> Block:
    return lambda scope, learned: (yes if test(scope) else no)(scope, learned)


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function that renders messages (records with ``role`` and ``text``)."""
    tokens = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL)
    place = 0

    def block(*ends: str) -> tuple[Block, str]:
        """Everything up to one of the tags ``ends``, and that tag."""
        nonlocal place
        parts: list[Block | str] = []
        while place < len(tokens):
            token = tokens[place]
            place += 1
            if token.startswith("{{"):
                x = _parse(token[2:-2])
                parts.append(_text(x.value) if isinstance(x, Constant) else _write(x))
            elif not token.startswith("{%"):
                parts += [token] if token else []
            else:
                tag, _, rest = token[2:-2].strip().partition(" ")
                if tag in ends:
                    return _sequence(parts), f"{tag} {rest}".strip()
                if tag == "for" and (m := re.fullmatch(r"\s*([a-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
                    parts.append(_loop(m[1], _parse(m[2]), block("endfor")[0]))
                elif tag == "if":
                    parts.append(condition(_parse(rest)))
                elif tag == "generation":
                    inner, _ = block("endgeneration")
                    parts.append(lambda scope, learned, inner=inner: inner(scope, True))
                else:
                    raise TemplateError(f"unexpected tag {token}")
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return _sequence(parts), ""

    def condition(test: Expression) -> Block:
        yes, end = block("elif", "else", "endif")
        no = _sequence([])
        if end.startswith("elif"):
            no = condition(_parse(end[4:]))
        elif end == "else":
            no, _ = block("endif")
        return (yes if test.value else no) if isinstance(test, Constant) else _branch(test, yes, no)

    run, _ = block()
    return lambda messages: run({"messages": messages}, False)


FORMATTED = "part int, text string, learned array<struct<start:int,end:int>>"


def format_conversations(turns: DataFrame, template: str = TURNS, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Render every conversation; its rows are the turns with the same ``key``.

    Returns ``key``, ``part`` (0, and more only where a conversation passes
    ``part_chars`` characters), the formatted ``text`` and the spans ``learned`` in
    generation blocks, as character positions.  Turns are ordered by number, null
    first, then by role and text; repeated rows are turns of their own.  Null
    roles and texts are empty.  Rows come sorted by key and part within a partition.
    """
    compile_template(template)  # a faulty template fails here, not in a task
    rows = (turns.select(F.col(f"`{key}`").alias(key), F.col(f"`{turn}`").alias("turn number"),
                         F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("speaker"),
                         F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("said"))
            .repartition(F.col(f"`{key}`")).sortWithinPartitions(f"`{key}`", "`turn number`", "speaker", "said"))

    kind = to_arrow_type(rows.schema[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        ready: list[tuple] = []
        size = 0
        for conversation, said in groupby((m for batch in batches for m in _messages(batch)), lambda m: m[0]):
            for part, (formatted, spans) in enumerate(_parts(render(m for _, m in said), part_chars)):
                ready.append((conversation, part, formatted, spans))
                size += len(formatted)
                if size >= part_chars:
                    yield _formatted(ready, key, kind)
                    ready, size = [], 0
        yield _formatted(ready, key, kind)

    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, {FORMATTED}")


def _messages(batch: pa.RecordBatch) -> Iterator[tuple[object, dict]]:
    keys, _, roles, texts = (c.to_pylist() for c in batch.columns)
    for k, r, t in zip(keys, roles, texts):
        yield k, {"role": r, "text": t}


def _parts(pieces: Iterator[Piece], part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """Join pieces into one text, or several that end with a message."""
    texts: list[str] = []
    spans: list[dict] = []
    size, part = 0, 0
    for piece in pieces:
        if piece is None:
            if size >= part_chars:
                yield "".join(texts), spans
                texts, spans, size, part = [], [], 0, part + 1
            continue
        text, learned = piece
        if learned and text:
            if spans and spans[-1]["end"] == size:
                spans[-1]["end"] += len(text)
            else:
                spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
    if texts or not part:
        yield "".join(texts), spans


def _formatted(rows: list[tuple], key: str, kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (kind, pa.int32(), pa.string(), spans))],
        names=[key, "part", "text", "learned"])


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest what can be read from conversations formatted with ``TURNS``.

    For each conversation: its turns and the SHA-256 of their roles and texts, a
    line break behind each; characters and SHA-256 of the texts to be learned; and
    the formatted characters.  ``formatted`` comes straight from
    ``format_conversations``, whose order this relies on.
    """
    key = formatted.columns[0]
    kind = to_arrow_type(formatted.schema[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done: list[tuple] = []
        for conversation, parts in groupby(rows, lambda r: r[0]):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n = learned_chars = chars = 0
            for _, _, text, spans in parts:
                for role, said in _TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n += 1
                for span in spans:
                    own = unescape(text[span["start"]: span["end"]])
                    learned.update(own.encode())
                    learned_chars += len(own)
                chars += len(text)
            done.append((conversation, n, turns.hexdigest(), learned_chars, learned.hexdigest(), chars))
            if len(done) == 10_000:
                yield _digests(done, key, kind)
                done = []
        yield _digests(done, key, kind)

    return formatted.mapInArrow(run, f"`{key}` {formatted.schema[0].dataType.simpleString()}, {DIGESTS}")


def _digests(rows: list[tuple], key: str, kind: pa.DataType) -> pa.RecordBatch:
    kinds = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                      names=[key, *(x.split()[0] for x in DIGESTS.split(", "))])
