"""A chat template compiler that parses source into a syntax tree, folds constants and generates Python closures.

A template is text with ``{{ expression }}``, ``{% if %}``, ``{% elif %}``, ``{% else %}``, ``{% endif %}`` and
``{# comments #}``. Output between ``{% generation %}`` and ``{% endgeneration %}`` is included in the loss mask.
A ``-`` just inside a tag strips the whitespace on that side. A single ``{% for message in messages %}`` loop splits
the template into opening, turn and closing sections, so the turns of a long conversation can be rendered separately.

Expressions are a small subset of Python. They are never passed to ``eval`` and can use only literals and allowlisted
variables and functions, so a template cannot access arbitrary objects, files or the interpreter.
"""

import ast
import operator
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

CONVERSATION_VARIABLES = ("loop.length",)
TURN_VARIABLES = (
    *CONVERSATION_VARIABLES,
    "message.role",
    "message.content",
    "loop.index",
    "loop.first",
    "loop.last",
)

_TEXT_FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "trim": str.strip,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}

_TAG_PATTERN = re.compile(
    r"""(\{\{(?:'[^']*'|"[^"]*"|[^'"])*?\}\}|\{%(?:'[^']*'|"[^"]*"|[^'"])*?%\}|\{#.*?#\})""",
    re.DOTALL,
)
_LOOP_STATEMENT = "for message in messages"
_END_OF_TEMPLATE = "the end"


class TemplateError(ValueError):
    """The template is malformed, or uses something outside the sandbox."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Write:
    value: "Node"


@dataclass(frozen=True)
class Generation:
    body: "Node"


@dataclass(frozen=True)
class Block:
    statements: tuple["Node", ...]


Node = Constant | Variable | Call | Conditional | Write | Generation | Block


@dataclass
class RenderContext:
    """Rendering state: the variables in scope, the output so far, and the loss mask spans as code point offsets."""

    variables: dict[str, Any]
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)


@dataclass(frozen=True)
class Template:
    """A compiled template, with one closure per section."""

    opening: Callable[[RenderContext], Any]
    turn: Callable[[RenderContext], Any]
    closing: Callable[[RenderContext], Any]

    def render(
        self,
        turns: Collection[tuple[str, str]],
        turns_before: int = 0,
        turns_after: int = 0,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive (role, content) turns of a conversation and return the text and loss spans."""
        n_turns = turns_before + len(turns) + turns_after
        context = RenderContext({"loop.length": n_turns})
        if not turns_before:
            self.opening(context)
        for index, (role, content) in enumerate(turns, turns_before + 1):
            values = (n_turns, role, content, index, index == 1, index == n_turns)
            context.variables.update(zip(TURN_VARIABLES, values, strict=True))
            self.turn(context)
        if not turns_after:
            self.closing(context)
        return "".join(context.pieces), context.loss_spans


def compile_template(source: str, names: Mapping[str, Any] | None = None) -> Template:
    """Compile ``source``. ``names`` provides additional constants and functions, which must have no side effects."""
    return Template(*(_compile_node(fold(section)) for section in parse(source, names)))


def parse(
    source: str, names: Mapping[str, Any] | None = None
) -> tuple[Node, Node, Node]:
    """Parse ``source`` into syntax trees for the sections before, inside and after the message loop."""
    names = {"true": True, "false": False, **_TEXT_FUNCTIONS, **(names or {})}
    tokens = _tokens(source)
    outer_parser = _Parser(tokens, names, CONVERSATION_VARIABLES)
    loop_parser = _Parser(tokens, names, TURN_VARIABLES)
    return (
        outer_parser.block(_LOOP_STATEMENT)[0],
        loop_parser.block("endfor")[0],
        outer_parser.block(_END_OF_TEMPLATE)[0],
    )


def fold(node: Node) -> Node:
    """Apply constant folding: evaluate constant calls and conditionals, and merge adjacent literal text."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Write(value):
            return Write(fold(value))
        case Generation(body):
            return Generation(fold(body))
        case Block(statements):
            merged: list[Node] = []
            for folded in map(fold, statements):
                for statement in (
                    folded.statements if isinstance(folded, Block) else [folded]
                ):
                    match merged[-1:], statement:
                        case [Write(Constant(previous))], Write(Constant(current)):
                            merged[-1] = Write(Constant(f"{previous}{current}"))
                        case _:
                            merged.append(statement)
            return Block(tuple(merged))
    return node


def _compile_node(node: Node) -> Callable[[RenderContext], Any]:
    match node:
        case Constant(value):
            return lambda _: value
        case Variable(name):
            return lambda context: context.variables[name]
        case Call(function, arguments):
            closures = list(map(_compile_node, arguments))
            return lambda context: function(*[closure(context) for closure in closures])
        case Conditional():
            test, then, otherwise = map(
                _compile_node, (node.test, node.then, node.otherwise)
            )
            return lambda context: (
                then(context) if test(context) else otherwise(context)
            )
        case Block(statements):
            closures = list(map(_compile_node, statements))
            return lambda context: [closure(context) for closure in closures]
        case Write():
            value = _compile_node(node.value)

            def write(context: RenderContext) -> None:
                context.pieces.append(text := str(value(context)))
                context.length += len(text)

            return write
        case Generation():
            body = _compile_node(node.body)

            def render_with_loss_span(context: RenderContext) -> None:
                start = context.length
                n_prior_spans = len(context.loss_spans)
                body(context)
                context.loss_spans[n_prior_spans:] = [(start, context.length)]

            return render_with_loss_span


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize ``source`` into (type, text) pairs, where the type is ``"text"``, ``"{{"`` or a tag's keyword."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2], strict=False):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed tag in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "text", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", content
        elif tag.startswith("{%"):
            conditional = re.fullmatch(r"(if|elif)\b(.*)", content, re.DOTALL)
            yield (
                conditional.groups() if conditional else (" ".join(content.split()), "")
            )
    yield _END_OF_TEMPLATE, ""


@dataclass
class _Parser:
    tokens: Iterator[tuple[str, str]]
    names: Mapping[str, Any]
    variables: Collection[str]

    def block(self, *end_tokens: str) -> tuple[Block, str, str]:
        """Parse statements up to one of ``end_tokens``, and return the block with that token's type and text."""
        statements: list[Node] = []
        while (token := next(self.tokens))[0] not in end_tokens:
            match token:
                case "text", text:
                    statements += [Write(Constant(text))] if text else []
                case "{{", source:
                    statements.append(Write(self.expression(source)))
                case "if", source:
                    statements.append(self.conditional(source))
                case "generation", _:
                    statements.append(Generation(self.block("endgeneration")[0]))
                case found, _:
                    raise TemplateError(
                        f"expected {' or '.join(end_tokens)}, found {found}"
                    )
        return Block(tuple(statements)), *token

    def conditional(self, test: str) -> Conditional:
        then, end_token, next_test = self.block("elif", "else", "endif")
        if end_token == "elif":
            return Conditional(self.expression(test), then, self.conditional(next_test))
        return Conditional(
            self.expression(test),
            then,
            self.block("endif")[0] if end_token == "else" else Block(()),
        )

    def expression(self, source: str) -> Node:
        try:
            return self._convert(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"cannot read the expression {source!r}") from error

    def _convert(self, node: ast.expr) -> Node:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self.names and not callable(
                self.names[name]
            ):
                return Constant(self.names[name])
            case ast.Attribute(ast.Name(namespace), attribute) if (
                f"{namespace}.{attribute}" in self.variables
            ):
                return Variable(f"{namespace}.{attribute}")
            case ast.Call(ast.Name(name), arguments, []) if callable(
                self.names.get(name)
            ):
                return self._call(self.names[name], *arguments)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return self._call(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(ast.Not() as op, operand):
                return self._call(_OPERATORS[type(op)], operand)
            case ast.Tuple(elements) | ast.List(elements):
                return self._call(lambda *values: values, *elements)
            case ast.BoolOp(op, [first, *rest]):
                rest_node = self._convert(
                    ast.BoolOp(op, rest) if len(rest) > 1 else rest[0]
                )
                branches = (
                    (rest_node, Constant(False))
                    if isinstance(op, ast.And)
                    else (Constant(True), rest_node)
                )
                return Conditional(self._convert(first), *branches)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(self._convert, (test, then, otherwise)))
        raise TemplateError(f"{ast.unparse(node)} is not allowed here")

    def _call(self, function: Callable, *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(self._convert, arguments)))
