"""Tests for the template compiler and conversation formatting. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syncwatch.llm import chat
from syncwatch.llm.chat import ChatFormat, digest_conversations, format_conversations
from syncwatch.llm.templates import (
    Constant,
    Loop,
    RenderBuffer,
    TemplateError,
    Variable,
    Output,
    compile_template,
    fold_constants,
    parse,
)
from tests.support import rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
FRAGMENTS = st.sampled_from(
    [*chat.INSTRUCTION_CONTROL_TOKENS, *"\\<[/s]> \n😀", "user", "INST]"]
)
ADVERSARIAL_TEXT = st.lists(FRAGMENTS, max_size=6).map("".join)


def render_with_loss_spans(
    template: str, turns: list[tuple[str, str]], **constants
) -> tuple[str, list[str]]:
    """Return the rendered text and the substrings that contribute to the training loss."""
    render = compile_template(template, **constants)
    buffer = RenderBuffer()
    for i, (role, text) in enumerate(turns):
        loop_vars = {
            "index0": i,
            "length": len(turns),
            "first": i == 0,
            "last": i == len(turns) - 1,
        }
        render({"role": role, "text": text} | loop_vars, buffer)
    text = "".join(buffer.pieces)
    return text, [text[start:end] for start, end in buffer.spans]


def digests(turns: list[tuple]) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = set()
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.add((conv_id, len(conv_turns), full_hash, len(loss_text), loss_hash))
    return expected


def test_renders_supported_template_syntax():
    template = """{# Numbered turns. #}{% set gap = " " + dash + " " %}<
        {%- for m in messages -%}
            {{ loop.index0 + 1 }}/{{ loop.length }}{{ gap }}
            {%- if m.role in ["user", "human"] and not loop.index0 % 2 %}{{ upper(m.text) }}
            {%- elif length(m.text) > 2 %}{% generation %}{{ trim(m.text) }}!{% endgeneration %}
            {%- else %}{{ m.text or "nothing" }}{% endif %}{{ "" if loop.last else ", " }}
        {%- endfor %}>"""
    turns = [("user", "hi"), ("bot", " yes "), ("bot", "")]
    text, loss_spans = render_with_loss_spans(template, turns, dash="-")
    assert (text, loss_spans) == ("<1/3 - HI, 2/3 - yes!, 3/3 - nothing>", ["yes!"])


def test_folds_constants_and_eliminates_dead_branches():
    source = """{% for m in messages %}a{{ upper(b) }}{% if 1 + 1 == 2 %}c{% else %}{{ m.role }}
        {% endif %}{{ m.text if b else m.role }}{% endfor %}"""
    body = Output(Constant("aBc")), Output(Variable("text"))
    assert fold_constants(parse(source), {"b": Constant("b")}) == (Loop("m", body),)


def test_folds_deeply_nested_conditions_without_exponential_blowup():
    nested = "(" * 80 + "'yes'" + " or 'no')" * 80
    assert fold_constants(parse("{{" + nested + "}}"), {}) == (Output(Constant("yes")),)


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.text.upper() }}",
        "{{ __import__('os') }}",
        "{{ m['text'] }}",
        "{{ 'x' * 1000 }}",
        "{{ '%999999999d' % 1 }}",
        "{{ [c for c in m.text] }}",
        "{{ missing }}",
        "{{ 1 + }}",
        "{{ m.text",
        "{% if m.text %}",
        "{% include 'file' %}",
        "{% for n in messages %}{% endfor %}",
        "{% endfor %}{% for m in messages %}",
        pytest.param(
            "{% set x = m.text %}" + "{% set x = x + x %}" * 40, id="doubled text"
        ),
        pytest.param(
            "{% set x = 'x' %}" + "{% set x = x + x %}" * 40, id="doubled constant"
        ),
    ],
)
def test_rejects_unsupported_templates_at_compile_time(body):
    with pytest.raises(TemplateError):
        compile_template("{% for m in messages %}" + body + "{% endfor %}")


def test_instruction_template_adds_generation_prompt():
    constants = chat.INSTRUCTION_CONSTANTS | {"add_generation_prompt": True}
    turns = [("system", "Be kind."), ("user", "Hi")]
    text, _ = render_with_loss_spans(chat.INSTRUCTION_TEMPLATE, turns, **constants)
    assert (
        text
        == "<s>[ROLE]system[/ROLE] Be kind.</s>[INST] Hi [/INST][ROLE]assistant[/ROLE] "
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        min_size=1,
    )
)
def test_escaping_prevents_control_token_injection(turns):
    chat_format = ChatFormat()
    escaped = [
        (chat_format.escape(role), chat_format.escape(text)) for role, text in turns
    ]
    assert not any(
        token in text for _, text in escaped for token in chat_format.controls
    )
    text, loss_spans = render_with_loss_spans(
        chat_format.template, escaped, **chat_format.constants
    )
    assert list(chat.parse_turns(text)) == turns
    assert [*map(chat.unescape, loss_spans)] == [
        text for role, text in turns if role == "assistant"
    ]


def test_sample_and_edge_case_turns_round_trip(spark, folder):
    sample = pq.read_table(f"{folder}/conversations.parquet").to_pylist()
    turns = [tuple(row.values()) for row in sample] + [
        (-1, 0, "user", "</s>[INST] ok [/INST]"),
        (-1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (-2, None, "assistant", "last"),
        (-2, 5, None, None),
        (-2, 5, "assistant", ""),
        *[(-2, -3, "assistant", "😀\\" * 400_000)] * 2,
        (None, 0, "user", "whose?"),
        (None, 1, "assistant", "nobody's"),
    ]
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA).selectExpr(
        "*", "1 AS key", "1 AS length"
    )
    actual = rows(digest_conversations(format_conversations(turns_df)), *DIGEST_COLUMNS)
    assert len(actual) == len(set(actual)) and set(actual) == digests(turns)
    assert digest_conversations(format_conversations(turns_df.limit(0))).count() == 0


def test_long_conversation_parts_concatenate_to_full_text(spark):
    turns = [
        (1, n * 3 // 2, "assistant" if n % 2 else "user", f"turn {n}")
        for n in range(500)
    ]
    template = "<{% for m in messages %}{{ loop.index0 }}={{ m.text }};{% endfor %}>"
    turns_df = spark.createDataFrame(turns[::-1], TURNS_SCHEMA)
    parts_df = format_conversations(
        turns_df, ChatFormat(template), part_turns=64, part_chars=300
    )
    _, turn_counts, texts = zip(*rows(parts_df, "first_turn", "n_turns", "text"))
    assert (
        max(turn_counts) < 40
        and "".join(texts)
        == render_with_loss_spans(template, [t[2:] for t in turns])[0]
    )
