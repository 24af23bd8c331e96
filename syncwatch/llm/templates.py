"""A small chat template language, compiled to Python closures.

    {{ bos }}{% for message in messages %}
      {% if message.role == "assistant" %}{% generation %}{{ message.text }}{% endgeneration %}
      {% elif loop.first %}...{% else %}...{% endif %}
    {% endfor %}{# a comment #}

A template has exactly one top-level loop over `messages`. A message has `role` and `text`, and
`loop` has `index0`, `length`, `first` and `last`. The output of a `generation` block is included in
the loss mask. `{% set name = ... %}` binds a variable for the rest of its block, and a `-` just
inside a tag strips the adjacent whitespace.

Expressions support literals, comparisons, `and`, `or`, `not`, `a if c else b`, `+`, `-`, `%` and
the `FUNCTIONS`. This allowlist is the sandbox: nothing is passed to `eval`, object attributes are
inaccessible, and no operation can build a value disproportionately larger than the template and
the message.

Compilation has three stages: `parse` builds the syntax tree, `fold_constants` evaluates everything
that does not depend on a message, and `compile_block` turns the result into closures.
"""

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

Value = str | int | bool | tuple
Scope = Mapping[str, Value]

MESSAGE_FIELDS = ("role", "text")
LOOP_FIELDS = ("index0", "length", "first", "last")
MAX_EXPRESSION_NODES = 1000
MAX_CONSTANT_LENGTH = 1 << 20

FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "trim": str.strip,
    "length": len,
    "string": str,
}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    value: Value


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Ternary:
    condition: "Expression"
    then: "Expression"
    otherwise: "Expression"


Expression = Constant | Variable | Call | Ternary


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    condition: Expression
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


@dataclass(frozen=True)
class Loop:
    name: str
    body: "Block"


Block = tuple[Output | Assign | If | Generation | Loop, ...]


def _translate_ast(node: ast.expr) -> Expression:
    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name(name):
            return Variable(name)
        case ast.Attribute(ast.Name(owner), name):
            return Variable(f"{owner}.{name}")
        case ast.List(items) | ast.Tuple(items) if all(
            type(i) is ast.Constant for i in items
        ):
            return Constant(tuple(_translate_ast(item).value for item in items))
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return Call(FUNCTIONS[name], (_translate_ast(argument),))
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return Call(_OPERATORS[type(op)], (_translate_ast(operand),))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return Call(
                _OPERATORS[type(op)], (_translate_ast(left), _translate_ast(right))
            )
        case ast.IfExp(condition, then, otherwise):
            return Ternary(
                _translate_ast(condition),
                _translate_ast(then),
                _translate_ast(otherwise),
            )
        case ast.BoolOp(op, [head, *tail]):
            first = _translate_ast(head)
            rest = _translate_ast(ast.BoolOp(op, tail) if tail[1:] else tail[0])
            return Ternary(
                first, *((rest, first) if type(op) is ast.And else (first, rest))
            )
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _parse_expression(source: str) -> Expression:
    try:
        return _translate_ast(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _tokenize(source: str) -> deque[tuple[str, str]]:
    """Return (kind, content) tokens. The kind is a tag keyword, `{{` for an expression, or empty for text."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    tokens = deque()
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        tokens.append(("", text.rstrip() if tag[2:3] == "-" else text))
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            tokens.append(("{{", content))
        elif tag.startswith("{%"):
            keyword, *rest = content.split(maxsplit=1) or [tag]
            tokens.append((keyword, "".join(rest)))
    return tokens


def _parse_if(tokens: deque, condition: str) -> If:
    then, keyword, content = _parse_block(tokens, "elif", "else", "endif")
    if keyword == "elif":
        return If(_parse_expression(condition), then, (_parse_if(tokens, content),))
    return If(
        _parse_expression(condition),
        then,
        _parse_block(tokens, "endif")[0] if keyword == "else" else (),
    )


def _parse_block(tokens: deque, *end_keywords: str) -> tuple[Block, str, str]:
    """Parse up to one of `end_keywords`. Return the statements, that keyword and its tag's content."""
    statements = []
    while tokens:
        kind, content = tokens.popleft()
        if kind in end_keywords:
            return tuple(statements), kind, content
        if kind in ("", "{{"):
            statements.append(
                Output(_parse_expression(content) if kind else Constant(content))
            )
        elif kind == "if":
            statements.append(_parse_if(tokens, content))
        elif kind == "generation":
            statements.append(Generation(_parse_block(tokens, "endgeneration")[0]))
        elif kind == "set" and (
            tag_match := re.fullmatch(r"(\w+)\s*=(.+)", content, re.DOTALL)
        ):
            statements.append(Assign(tag_match[1], _parse_expression(tag_match[2])))
        elif (
            kind == "for"
            and not end_keywords
            and (tag_match := re.fullmatch(r"(\w+) in messages", content))
        ):
            statements.append(Loop(tag_match[1], _parse_block(tokens, "endfor")[0]))
        else:
            raise TemplateError(f"unexpected tag: {kind} {content}")
    if end_keywords:
        raise TemplateError(f"missing {end_keywords[-1]}")
    return tuple(statements), "", ""


def parse(source: str) -> Block:
    """Parse a template into a syntax tree."""
    return _parse_block(_tokenize(source))[0]


def _count_nodes(expression: Expression) -> int:
    match expression:
        case Call(_, arguments):
            return 1 + sum(map(_count_nodes, arguments))
        case Ternary(condition, then, otherwise):
            return (
                1
                + _count_nodes(condition)
                + _count_nodes(then)
                + _count_nodes(otherwise)
            )
    return 1


def _evaluate_constant_call(
    function: Callable, arguments: tuple[Constant, ...]
) -> Constant:
    try:
        value = function(*(argument.value for argument in arguments))
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(str(error)) from error
    if len(str(value)) > MAX_CONSTANT_LENGTH:
        raise TemplateError("a constant is too long")
    return Constant(value)


def _fold_expression(
    expression: Expression, bindings: Mapping[str, Expression]
) -> Expression:
    match expression:
        case Variable(name) if name not in bindings:
            raise TemplateError(f"unknown name: {name}")
        case Variable(name):
            return bindings[name]
        case Call(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return _evaluate_constant_call(function, arguments)
            expression = Call(function, arguments)
        case Ternary(condition, then, otherwise):
            folded_condition = _fold_expression(condition, bindings)

            def fold_branch(branch: Expression) -> Expression:
                # `and` and `or` reuse their condition as a branch, which must not be folded twice.
                return (
                    folded_condition
                    if branch is condition
                    else _fold_expression(branch, bindings)
                )

            if isinstance(folded_condition, Constant):
                return fold_branch(then if folded_condition.value else otherwise)
            expression = Ternary(
                folded_condition, fold_branch(then), fold_branch(otherwise)
            )
    if _count_nodes(expression) > MAX_EXPRESSION_NODES:
        raise TemplateError("an expression is too large")
    return expression


def _merge_adjacent_text(statements: list) -> Block:
    """Merge adjacent constant outputs and drop empty ones."""
    merged = []
    for statement in statements:
        match merged[-1:], statement:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(prev_text))], Output(Constant(text)):
                merged[-1] = Output(Constant(f"{prev_text}{text}"))
            case _:
                merged.append(statement)
    return tuple(merged)


def fold_constants(block: Block, bindings: Mapping[str, Expression]) -> Block:
    """Resolve variables, evaluate constant expressions and eliminate dead branches in a block."""
    bindings, statements = dict(bindings), []
    for statement in block:
        match statement:
            case Output(value):
                statements.append(Output(_fold_expression(value, bindings)))
            case Assign(name, value):
                bindings[name] = _fold_expression(value, bindings)
            case If(condition, then, otherwise):
                if isinstance(
                    condition := _fold_expression(condition, bindings), Constant
                ):
                    statements += fold_constants(
                        then if condition.value else otherwise, bindings
                    )
                else:
                    statements.append(
                        If(
                            condition,
                            fold_constants(then, bindings),
                            fold_constants(otherwise, bindings),
                        )
                    )
            case Generation(body):
                statements.append(Generation(fold_constants(body, bindings)))
            case Loop(name, body):
                loop_bindings = {
                    f"{name}.{key}": Variable(key) for key in MESSAGE_FIELDS
                }
                loop_bindings |= {f"loop.{key}": Variable(key) for key in LOOP_FIELDS}
                statements.append(
                    Loop(name, fold_constants(body, bindings | loop_bindings))
                )
    return _merge_adjacent_text(statements)


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its loss mask spans, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Renderer = Callable[[Scope, RenderBuffer], None]


def _compile_expression(expression: Expression) -> Callable[[Scope], Value]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
        case Call(function, [argument]):
            operand = _compile_expression(argument)
            return lambda scope: function(operand(scope))
        case Call(function, arguments):
            left, right = map(_compile_expression, arguments)
            return lambda scope: function(left(scope), right(scope))
        case Ternary(condition, then, otherwise):
            predicate = _compile_expression(condition)
            then_fn = _compile_expression(then)
            else_fn = _compile_expression(otherwise)
            return lambda scope: then_fn(scope) if predicate(scope) else else_fn(scope)


def _compile_statement(statement: Output | If | Generation) -> Renderer:
    match statement:
        case Output(value):
            evaluate = _compile_expression(value)

            def render(scope: Scope, out: RenderBuffer) -> None:
                out.pieces.append(text := str(evaluate(scope)))
                out.length += len(text)

        case If(condition, then, otherwise):
            predicate = _compile_expression(condition)
            render_then = compile_block(then)
            render_else = compile_block(otherwise)

            def render(scope: Scope, out: RenderBuffer) -> None:
                (render_then if predicate(scope) else render_else)(scope, out)

        case Generation(body):
            render_body = compile_block(body)

            def render(scope: Scope, out: RenderBuffer) -> None:
                start, span_index = out.length, len(out.spans)
                render_body(scope, out)
                out.spans[span_index:] = [(start, out.length)]

    return render


def compile_block(block: Block) -> Renderer:
    """Compile a constant-folded block into a renderer. The block must not contain a loop."""
    renderers = [_compile_statement(statement) for statement in block]

    def render(scope: Scope, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(scope, out)

    return renderers[0] if len(renderers) == 1 else render


def compile_template(source: str, **constants: Value) -> Renderer:
    """Compile a template into a closure that renders one message from its message and loop fields.

    Content before the loop is rendered with the first message, and content after it with the last.
    This allows a conversation to be split across tasks and rendered in parts.
    """
    bindings = {"true": True, "false": False} | constants
    tree = fold_constants(
        parse(source), {name: Constant(value) for name, value in bindings.items()}
    )
    loop_indices = [
        index for index, statement in enumerate(tree) if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs exactly one loop over messages")
    prefix = If(Variable("first"), tree[: loop_indices[0]], ())
    suffix = If(Variable("last"), tree[loop_indices[0] + 1 :], ())
    return compile_block((prefix, *tree[loop_indices[0]].body, suffix))
