"""Compile chat templates to Python closures.

The language is a restricted subset of the Jinja syntax that chat models commonly ship with:

- ``{{ expression }}`` outputs a value, ``{# ... #}`` is a comment, and a ``-`` at either end of a
  tag strips the adjacent whitespace;
- ``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% endif %}`` define conditionals;
- ``{% generation %} ... {% endgeneration %}`` marks the text that a model is trained to generate;
- a single top-level ``{% for message in messages %} ... {% endfor %}`` iterates over the turns and
  exposes ``message.role`` and ``content``, and ``loop.index0``, ``first``, ``last`` and ``length``.

Expressions support literals, compile-time constants, ``+ - %``, comparisons, ``in``, ``and``,
``or``, ``not``, ``a if c else b`` and the filters ``| trim``, ``| lower`` and ``| upper``. Function
calls, Python attribute access and other loops are not supported. A template can therefore access
only the current turn, and each turn can be rendered independently of the rest of its conversation.
"""

import ast
import itertools
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from candlemill.errors import CandlemillError


class TemplateError(CandlemillError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Turn(NamedTuple):
    """The context available to a template while it renders one message."""

    role: str
    content: str
    index0: int
    length: int
    first: bool
    last: bool


# A piece of rendered text, and whether it is inside a generation block.
Piece = tuple[str, bool]
Renderer = Callable[[Turn], list[Piece]]


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: Any


@dataclass(frozen=True)
class Field:
    """A reference to a field of the current `Turn`."""

    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its arguments."""

    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or an if/else statement."""

    condition: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Output:
    """A statement that outputs a value."""

    value: "Node"
    generated: bool


@dataclass(frozen=True)
class Block:
    """A sequence of statements."""

    statements: tuple["Node", ...] = ()


Node = Constant | Field | Apply | Conditional | Output | Block

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_LOOP_PATTERN = re.compile(r"(\w+)\s+in\s+messages")
_LITERALS = {"true": True, "false": False, "none": None}
_FILTERS = {"trim": str.strip, "lower": str.lower, "upper": str.upper}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Integers only, because %-formatting a string could produce unbounded output.
    ast.Mod: lambda a, b: operator.index(a) % operator.index(b),
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


def compile_template(source: str, constants: Mapping[str, Any]) -> Renderer:
    """Compile a template to a function that renders one turn.

    Content before the loop is rendered with the first turn, and content after it with the last.
    """
    return compile_node(fold(parse(source, constants)))


def parse(source: str, constants: Mapping[str, Any]) -> Block:
    """Parse a template into the syntax tree that is rendered for each turn."""
    parser = _Parser(_tokens(source), {**_LITERALS, **constants})
    prefix, _, header = parser.block("for")
    if not (loop_match := _LOOP_PATTERN.fullmatch(header)):
        raise TemplateError(
            f"the only loop is 'for NAME in messages', not 'for {header}'"
        )
    parser.records = {
        loop_match[1]: ("role", "content"),
        "loop": ("index0", "length", "first", "last"),
    }
    body, *_ = parser.block("endfor")
    parser.records = {}
    suffix, *_ = parser.block("end")
    is_first, is_last = Field("first"), Field("last")
    return Block(
        (
            Conditional(is_first, prefix, Block()),
            body,
            Conditional(is_last, suffix, Block()),
        )
    )


def fold(node: Node) -> Node:
    """Fold constants, eliminate dead branches and merge adjacent text."""
    match node:
        case Apply(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(
                    _call(function, [argument.value for argument in arguments])
                )
            return Apply(function, arguments)
        case Conditional(condition, then, otherwise):
            if isinstance(condition := fold(condition), Constant):
                return fold(then if condition.value else otherwise)
            then, otherwise = fold(then), fold(otherwise)
            return (
                then
                if then == otherwise == Block()
                else Conditional(condition, then, otherwise)
            )
        case Output(value, generated):
            return Output(fold(value), generated)
        case Block(statements):
            folded = (
                s.statements if isinstance(s, Block) else (s,)
                for s in map(fold, statements)
            )
            return Block(
                tuple(_merge_adjacent_text(itertools.chain.from_iterable(folded)))
            )
    return node


def compile_node(node: Node) -> Callable[[Turn], Any]:
    """Compile a node to a closure that returns an expression's value or a statement's output pieces."""
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.attrgetter(name)
        case Apply(function, arguments):
            argument_fns = [compile_node(argument) for argument in arguments]
            return lambda turn: _call(function, [fn(turn) for fn in argument_fns])
        case Conditional(condition, then, otherwise):
            predicate = compile_node(condition)
            then_fn = compile_node(then)
            else_fn = compile_node(otherwise)
            return lambda turn: then_fn(turn) if predicate(turn) else else_fn(turn)
        case Output(value, generated):
            value_fn = compile_node(value)
            return lambda turn: [(str(value_fn(turn)), generated)]
        case Block(statements):
            statement_fns = [compile_node(statement) for statement in statements]
            return lambda turn: [piece for fn in statement_fns for piece in fn(turn)]


def _call(function: Callable, arguments: list) -> Any:
    try:
        return function(*arguments)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"an expression cannot be evaluated: {error}") from None


def _merge_adjacent_text(statements: Iterator[Node]) -> Iterator[Node]:
    def get_merge_key(statement: Node) -> bool | None:
        is_text = isinstance(statement, Output) and isinstance(
            statement.value, Constant
        )
        return statement.generated if is_text else None

    for generated, group in itertools.groupby(statements, get_merge_key):
        if generated is None:
            yield from group
        elif text := "".join(str(output.value.value) for output in group):
            yield Output(Constant(text), generated)


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens; kind is ``{{`` for an expression, ``""`` for text, or a tag keyword."""
    parts = _TAG_PATTERN.split(source)
    for prev_tag, text, tag in zip(
        ["", *parts[1::2]], parts[::2], [*parts[1::2], "{% end %}"]
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "", text.rstrip() if tag[2] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", content
        elif tag.startswith("{%"):
            keyword, *rest = content.split(maxsplit=1) or ["{%"]
            yield keyword, "".join(rest)


class _Parser:
    def __init__(self, tokens: Iterator[tuple[str, str]], constants: Mapping[str, Any]):
        self._tokens = tokens
        self._constants = constants
        self.records: dict[str, tuple[str, ...]] = {}

    def block(self, *end_tags: str, generated: bool = False) -> tuple[Block, str, str]:
        """Parse up to one of ``end_tags`` and return the block with that tag's keyword and content."""
        statements = []
        for kind, content in self._tokens:
            if kind in end_tags:
                break
            if kind in ("", "{{"):
                value = self._expression(content) if kind else Constant(content)
                statements.append(Output(value, generated))
            elif kind == "if":
                statements.append(self._choice(content, generated))
            elif kind == "generation":
                statements.append(self.block("endgeneration", generated=True)[0])
            else:
                raise TemplateError(
                    f"expected {' or '.join(end_tags)}, but found {kind!r}"
                )
        return Block(tuple(statements)), kind, content

    def _choice(self, condition: str, generated: bool) -> Conditional:
        then, end_tag, content = self.block(
            "elif", "else", "endif", generated=generated
        )
        if end_tag == "elif":
            otherwise = self._choice(content, generated)
        else:
            otherwise = (
                self.block("endif", generated=generated)[0]
                if end_tag == "else"
                else Block()
            )
        return Conditional(self._expression(condition), then, otherwise)

    def _expression(self, source: str) -> Node:
        try:
            return self._translate(ast.parse(f"({source or '?'})", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"{source!r} is no expression: {error.msg}") from None

    def _translate(self, node: ast.expr) -> Node:
        """Convert an allowlisted Python AST node to a template node, without executing it."""
        translate = self._translate
        match node:
            case ast.Constant(str() | int() | None as value):
                return Constant(value)
            case ast.Name(name) if name in self._constants:
                return Constant(self._constants[name])
            case ast.Attribute(ast.Name(record), field) | ast.Subscript(
                ast.Name(record), ast.Constant(field)
            ) if field in self.records.get(record, ()):
                return Field(field)
            case ast.List(items) | ast.Tuple(items):
                return Apply(lambda *values: values, tuple(map(translate, items)))
            case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in _FILTERS:
                return Apply(_FILTERS[name], (translate(value),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Apply(_OPERATORS[type(op)], (translate(left), translate(right)))
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return Apply(_OPERATORS[type(op)], (translate(operand),))
            case ast.IfExp(condition, then, otherwise):
                return Conditional(
                    translate(condition), translate(then), translate(otherwise)
                )
            case ast.BoolOp(op, [first, *others]):
                rest = translate(ast.BoolOp(op, others) if others[1:] else others[0])
                if isinstance(op, ast.And):
                    return Conditional(translate(first), rest, Constant(False))
                return Apply(lambda a, b: a or b, (translate(first), rest))
        raise TemplateError(f"a template may not use {ast.unparse(node)!r} here")
