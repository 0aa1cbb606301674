"""A small template language for chat formats, compiled to Python closures.

Supported: `{{ expression }}`, `{% for x in name %}`, `{% if %}` / `{% elif %}` / `{% else %}`, and
`{% generation %}`, whose output is marked as text that a model shall learn to write. Expressions
know texts, numbers, names, fields (`turn.role`), `==`, `!=`, `and`, `or`, `not`, `+` and the
filters `escape`, `trim`, `upper`, `lower`. There are no calls and no attributes of Python objects,
so a template can read only the values it is given.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

#: A part of the output and whether it stands in a generation block.
Piece = tuple[str, bool]

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.DOTALL)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.+|()]))")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not well-formed."""


def _tokens(source: str) -> list[tuple[str, object]]:
    out: list[tuple[str, object]] = []
    at = 0
    source = source.strip()
    while at < len(source):
        match = _TOKENS.match(source, at)
        if not match:
            raise TemplateError(f"unexpected {source[at:at + 10]!r}")
        text, number, name, sign = match.groups()
        if text is not None:
            out.append(("const", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL)))
        elif number is not None:
            out.append(("const", int(number)))
        else:
            out.append(("name", name) if name else ("sign", sign))
        at = match.end()
    return out


def _expression(source: str):
    """A syntax tree of tuples: (const, value), (name, n), (field, tree, n), (filter, tree, n), (operator, tree, tree)."""
    tokens = [*_tokens(source), ("end", None)]

    def take(*wanted) -> bool:
        if tokens[0] in wanted:
            tokens.pop(0)
            return True
        return False

    def either():
        tree = both()
        while take(("name", "or")):
            tree = ("or", tree, both())
        return tree

    def both():
        tree = negated()
        while take(("name", "and")):
            tree = ("and", tree, negated())
        return tree

    def negated():
        return ("not", negated()) if take(("name", "not")) else compared()

    def compared():
        tree = added()
        if tokens[0] in (("sign", "=="), ("sign", "!=")):
            tree = (tokens.pop(0)[1], tree, added())
        return tree

    def added():
        tree = value()
        while take(("sign", "+")):
            tree = ("+", tree, value())
        return tree

    def value():
        kind, what = tokens.pop(0)
        if (kind, what) == ("sign", "("):
            tree = either()
            if not take(("sign", ")")):
                raise TemplateError("missing )")
        elif kind in ("const", "name"):
            tree = (kind, what)
        else:
            raise TemplateError(f"unexpected {what!r}")
        while tokens[0] in (("sign", "."), ("sign", "|")):
            sign = tokens.pop(0)[1]
            kind, what = tokens.pop(0)
            if kind != "name":
                raise TemplateError(f"a name must follow {sign}")
            tree = ("field" if sign == "." else "filter", tree, what)
        return tree

    tree = either()
    if tokens[0][0] != "end":
        raise TemplateError(f"unexpected {tokens[0][1]!r}")
    return tree


def parse(source: str) -> list:
    """The template as a tree: text, (out, expr), (for, name, expr, body), (if, [(expr, body)]), (generation, body)."""
    root: list = []
    stack: list[tuple[str, list]] = [("", root)]
    at = 0
    for match in [*_TAGS.finditer(source), None]:
        body = stack[-1][1]
        if text := source[at : match.start() if match else len(source)]:
            body.append(("out", ("const", text)))
        if match is None:
            break
        at = match.end()
        if match[1] is not None:
            body.append(("out", _expression(match[1])))
            continue
        word, _, rest = match[2].strip().partition(" ")
        if word == "for":
            name, _, values = rest.strip().partition(" in ")
            inner: list = []
            body.append(("for", name.strip(), _expression(values), inner))
            stack.append((word, inner))
        elif word == "if":
            inner = []
            cases = [(_expression(rest), inner)]
            body.append(("if", cases))
            stack.append((word, inner))
        elif word in ("elif", "else") and stack[-1][0] == "if":
            stack.pop()
            inner = []
            stack[-1][1][-1][1].append((_expression(rest) if word == "elif" else ("const", True), inner))
            stack.append(("if", inner))
        elif word == "generation":
            inner = []
            body.append(("generation", inner))
            stack.append((word, inner))
        elif word.startswith("end") and len(stack) > 1 and stack[-1][0] == word[3:]:
            stack.pop()
        else:
            raise TemplateError(f"unexpected {match[0]!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return root


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "or": lambda a, b: a or b, "and": lambda a, b: a and b,
    "+": lambda a, b: f"{a}{b}" if isinstance(a, str) or isinstance(b, str) else a + b,
}


class Compiler:
    """Turns a template into a function from values to output pieces."""

    def __init__(self, escape: Callable[[str], str]):
        self.filters = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}

    def fold(self, tree):
        """The expression with all parts computed that do not depend on values."""
        kind, *rest = tree
        if kind in ("const", "name"):
            return tree
        if kind == "filter" and rest[1] not in self.filters:
            raise TemplateError(f"unknown filter {rest[1]}")
        parts = [self.fold(x) if isinstance(x, tuple) else x for x in rest]
        tree = (kind, *parts)
        if kind != "field" and all(x[0] == "const" for x in parts if isinstance(x, tuple)):
            return ("const", self.evaluator(tree)({}))
        return tree

    def evaluator(self, tree) -> Callable[[Mapping], object]:
        kind, *rest = tree
        if kind == "const":
            value = rest[0]
            return lambda values: value
        if kind == "name":
            name = rest[0]
            return lambda values: values.get(name, "")
        first = self.evaluator(rest[0])
        if kind == "field":
            name = rest[1]
            return lambda values: found.get(name, "") if isinstance(found := first(values), Mapping) else ""
        if kind == "filter":
            change = self.filters[rest[1]]
            return lambda values: change(str(first(values)))
        if kind == "not":
            return lambda values: not first(values)
        second, operator = self.evaluator(rest[1]), _OPERATORS[kind]
        return lambda values: operator(first(values), second(values))

    def body(self, nodes: list, generated: bool = False) -> Callable[[dict], Iterator[Piece]]:
        steps: list = []
        for kind, *rest in nodes:
            if kind == "out":
                tree = self.fold(rest[0])
                if tree[0] == "const" and steps and isinstance(steps[-1], str):
                    steps[-1] += str(tree[1])
                else:
                    steps.append(str(tree[1]) if tree[0] == "const" else self._output(tree, generated))
            elif kind == "generation":
                steps.append(self.body(rest[0], True))
            elif kind == "for":
                steps.append(self._loop(rest[0], self.evaluator(self.fold(rest[1])), self.body(rest[2], generated)))
            else:
                cases = [(self.fold(test), self.body(inner, generated)) for test, inner in rest[0]]
                cases = [(test, inner) for test, inner in cases if test[0] != "const" or test[1]]
                steps.append(self._choice([(self.evaluator(test), inner) for test, inner in cases]))
        steps = [(lambda values, text=s: iter(((text, generated),))) if isinstance(s, str) else s for s in steps]

        def run(values: dict) -> Iterator[Piece]:
            for step in steps:
                yield from step(values)

        return run

    def _output(self, tree, generated: bool):
        value = self.evaluator(tree)
        return lambda values: iter(((str(value(values)), generated),))

    @staticmethod
    def _loop(name: str, items: Callable, inner: Callable):
        def run(values: dict) -> Iterator[Piece]:
            for i, item in enumerate(items(values)):
                yield from inner(values | {name: item, "loop": {"first": i == 0, "index": i + 1}})

        return run

    @staticmethod
    def _choice(cases: list):
        def run(values: dict) -> Iterator[Piece]:
            for test, inner in cases:
                if test(values):
                    yield from inner(values)
                    return

        return run


def compile_template(source: str, escape: Callable[[str], str]) -> Callable[[dict], Iterator[Piece]]:
    """A function that renders the template piece by piece; loops read their items lazily."""
    return Compiler(escape).body(parse(source))
