"""A small template language for chats, compiled to Python closures.

``{{ expression }}`` prints; ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}`` and ``{% end %}`` steer; what ``{% generation %}`` encloses is
marked as text the model is to learn.  Expressions know names, constants,
members (``turn.role``), comparisons, ``and``/``or``/``not``, ``+``, ``a if c else b``
and filters (``turn.text|escape``).  Nothing else parses, so a template can
neither call functions nor reach Python objects.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt,
           ast.LtE: operator.le, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class Output:
    """Rendered text and the (start, end) spans to learn, in code points."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


Expression = Callable[[dict], object]
Step = Callable[[dict, Output], None]


@dataclass
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object

    def __call__(self, _names: dict) -> object:
        return self.value


def expression(source: str, filters: Mapping[str, Callable]) -> Expression:
    """Compile an expression; parts without names are computed once, here."""

    def fold(run: Expression, *parts: Expression) -> Expression:
        return Constant(run({})) if all(isinstance(p, Constant) for p in parts) else run

    def build(node: ast.AST) -> Expression:
        match node:
            case ast.Constant(value=value) if isinstance(value, str | int | float | None):
                return Constant(value)
            case ast.Name(id=name):
                return lambda names: names[name]
            case ast.Attribute(value=of, attr=name):
                owner = build(of)
                return lambda names: owner(names)[name]
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                value, apply = build(left), filters[name]
                return fold(lambda names: apply(value(names)), value)
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                a, b = build(left), build(right)
                return fold(lambda names: a(names) + b(names), a, b)
            case ast.UnaryOp(op=ast.Not(), operand=of):
                value = build(of)
                return fold(lambda names: not value(names), value)
            case ast.BoolOp(op=op, values=values):
                parts, stop = [build(v) for v in values], isinstance(op, ast.Or)

                def either(names: dict) -> object:
                    for part in parts:
                        if bool(value := part(names)) == stop:
                            break
                    return value
                return fold(either, *parts)
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
                a, b, test = build(left), build(right), COMPARE[type(op)]
                return fold(lambda names: test(a(names), b(names)), a, b)
            case ast.IfExp(test=test, body=body, orelse=other):
                t, a, b = build(test), build(body), build(other)
                return fold(lambda names: a(names) if t(names) else b(names), t, a, b)
        raise ValueError(f"not allowed in a template: {ast.unparse(node)}")

    return build(ast.parse(source.strip(), mode="eval").body)


@dataclass
class Block:
    """A node of the syntax tree: a tag with what it encloses, up to its ``end``."""

    tag: str
    body: list[Block | str] = field(default_factory=list)
    other: list[Block | str] = field(default_factory=list)  # after elif or else


def parse(source: str) -> list[Block | str]:
    """Text and blocks, nested as their tags are."""
    root = Block("")
    stack: list[tuple[Block, list, int]] = [(root, root.body, 1)]  # the last: how many one ``end`` closes
    for token in TAGS.split(source):
        block, into, depth = stack[-1]
        if token.startswith("{{"):
            into.append(Block("print " + token[2:-2].strip()))
        elif not token.startswith("{%"):
            into += [token] if token else []
        elif (tag := token[2:-2].strip()) == "end":
            del stack[-depth:]
            if not stack:
                raise ValueError("a template has more ends than blocks")
        elif tag == "else" or tag.startswith("elif "):
            if not block.tag.startswith("if "):
                raise ValueError(f"{tag} outside an if")
            stack[-1] = (Block("else"), block.other, depth)
            if tag != "else":
                inner = Block(tag[2:])
                block.other.append(inner)
                stack.append((inner, inner.body, depth + 1))
        else:
            inner = Block(tag)
            into.append(inner)
            stack.append((inner, inner.body, 1))
    if len(stack) > 1:
        raise ValueError(f"{stack[-1][0].tag} has no end")
    return root.body


def steps(nodes: list[Block | str], filters: Mapping[str, Callable]) -> Step:
    """One closure that renders the nodes in turn; neighbouring constants are joined."""
    made: list[Step | str] = []
    for node in nodes:
        step = node if isinstance(node, str) else _step(node, filters)
        if isinstance(step, str) and made and isinstance(made[-1], str):
            made[-1] += step
        else:
            made.append(step)
    run = [(lambda names, out, text=s: out.write(text)) if isinstance(s, str) else s for s in made]

    def all_of(names: dict, out: Output) -> None:
        for step in run:
            step(names, out)
    return all_of


def _step(block: Block, filters: Mapping[str, Callable]) -> Step | str:
    kind, _, rest = block.tag.partition(" ")
    body = steps(block.body, filters) if kind != "print" else None
    if kind == "print":
        value = expression(rest, filters)
        return str(value.value) if isinstance(value, Constant) else lambda names, out: out.write(str(value(names)))
    if kind == "for" and (found := re.fullmatch(r"(\w+) in (.+)", rest, re.S)):
        name, items = found[1], expression(found[2], filters)

        def loop(names: dict, out: Output) -> None:
            for item in items(names):
                body({**names, name: item}, out)
        return loop
    if kind == "if":
        test, other = expression(rest, filters), steps(block.other, filters)
        if isinstance(test, Constant):
            return body if test.value else other
        return lambda names, out: (body if test(names) else other)(names, out)
    if kind == "generation":
        def marked(names: dict, out: Output) -> None:
            start = out.size
            body(names, out)
            out.spans.append((start, out.size))
        return marked
    raise ValueError(f"unknown template tag: {block.tag}")


class Template:
    def __init__(self, source: str, filters: Mapping[str, Callable] | None = None):
        self.run = steps(parse(source), filters or {})

    def render(self, **names: object) -> tuple[str, list[tuple[int, int]]]:
        """The text and its spans to learn."""
        out = Output()
        self.run(names, out)
        return "".join(out.parts), out.spans
