"""Render conversations as training text with loss mask spans."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.functions.arrow import build_result_schemas
from syncwatch.llm.batches import Batches, map_batches, split_batches_by_bytes
from syncwatch.llm.templates import Renderer, RenderBuffer, Value, compile_template
from syncwatch.schemas import Schema

INSTRUCTION_TEMPLATE = """
{{- bos -}}
{% for message in messages -%}
  {% if message.role == "user" -%}
    [INST] {{ message.text }} [/INST]
  {%- elif message.role == "assistant" -%}
    [ROLE]assistant[/ROLE] {% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
  {%- else -%}
    [ROLE]{{ message.role }}[/ROLE] {{ message.text + eos }}
  {%- endif %}
{%- endfor %}
{%- if add_generation_prompt %}[ROLE]assistant[/ROLE] {% endif -%}
"""
INSTRUCTION_CONSTANTS = {"bos": "<s>", "eos": "</s>", "add_generation_prompt": False}
INSTRUCTION_CONTROL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
_INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST] (.*?) \[/INST]|\[ROLE](.*?)\[/ROLE] (.*?)</s>", re.DOTALL
)

PART_COLUMNS = {
    "conv_id": "bigint",
    "first_turn": "bigint",
    "n_turns": "bigint",
    "is_whole": "boolean",
    "text": "string",
    "loss_spans": "array<struct<start: bigint, end: bigint>>",
}
DIGEST_COLUMNS = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with its constants and reserved control tokens.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control token. This prevents a message from injecting a fake turn, and
    `unescape` reverses it.
    """

    template: str = INSTRUCTION_TEMPLATE
    constants: Mapping[str, Value] = field(default_factory=INSTRUCTION_CONSTANTS.copy)
    controls: tuple[str, ...] = INSTRUCTION_CONTROL_TOKENS

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError("a control string needs two characters, and no backslash")

    @cached_property
    def _escaped_characters(self) -> re.Pattern:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        # Match case-insensitively, because a template may change the case of the text.
        return re.compile("|".join([r"\\", *patterns]), re.IGNORECASE)

    def escape(self, text: str) -> str:
        return self._escaped_characters.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse (role, text) pairs from text rendered with the instruction template."""
    for match in _INSTRUCTION_TURN_PATTERN.finditer(formatted):
        user_text, role, text = match.groups()
        yield (
            ("user", unescape(user_text))
            if role is None
            else (unescape(role), unescape(text))
        )


def _map_rows(df: DataFrame, func, output_schema: Schema) -> DataFrame:
    """Apply a row-iterator function to each partition, buffering only a few rows at a time."""
    spark_schema, arrow_schema = build_result_schemas(output_schema)

    def process_partition(batches: Batches) -> Batches:
        results = func(
            row
            for batch in split_batches_by_bytes(batches)
            for row in batch.to_pylist()
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def _render_parts(
    turns: Iterator[dict], style: ChatFormat, render: Renderer, part_chars: int
) -> Iterator[dict]:
    buckets = groupby(turns, itemgetter("conv_id", "start", "stop", "length"))
    for (conv_id, start, stop, length), rows in buckets:
        buffer, first_turn = RenderBuffer(), start
        for index, row in enumerate(rows, start):
            context = {"index0": index, "length": length, "first": not index}
            context |= {
                "role": style.escape(row["role"]),
                "text": style.escape(row["text"]),
            }
            render(context | {"last": index + 1 == length}, buffer)
            if index + 1 == stop or buffer.length >= part_chars:
                count = index + 1 - first_turn
                part = (
                    conv_id,
                    first_turn,
                    count,
                    count == length,
                    "".join(buffer.pieces),
                    buffer.spans,
                )
                yield dict(zip(PART_COLUMNS, part))
                buffer, first_turn = RenderBuffer(), index + 1


def format_conversations(
    turns: DataFrame,
    style: ChatFormat = ChatFormat(),
    *,
    part_turns: int = 512,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` with a compiled template.

    Returns `conv_id`, `first_turn` (zero-based), `n_turns`, `is_whole`, `text` and `loss_spans`
    (code point offsets into `text`, end exclusive). Most conversations produce one row. Very long
    ones are split into parts rendered by different tasks; concatenating the parts in `first_turn`
    order gives the full text.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Rows are not deduplicated. Rows with a null `conv_id` form one conversation.
    Other columns are ignored.

    Args:
        part_turns: Maximum number of consecutive turn numbers in a part.
        part_chars: Soft size limit in code points. A part ends with the turn that reaches it.
    """
    render = compile_template(style.template, **style.constants)
    conv_id = F.col("conv_id").cast("long")
    turn = F.col("turn").cast("long")
    bucket = F.coalesce(F.floor(turn / part_turns), F.lit((1 << 63) - 1))
    # Wrap the join key in a struct so that null ids compare equal.
    key = F.struct(conv_id.alias("conv_id"), bucket.alias("stretch")).alias("key")
    keyed_df = turns.select(
        key, turn, F.col("role").cast("string"), F.col("text").cast("string")
    )

    conv_window = Window.partitionBy("key.conv_id")
    stop = F.sum("count").over(conv_window.orderBy("key.stretch"))
    offsets_df = (
        keyed_df.groupBy("key")
        .count()
        .select(
            "key",
            (stop - F.col("count")).alias("start"),
            stop.alias("stop"),
            F.sum("count").over(conv_window).alias("length"),
        )
    )
    # Repartition explicitly so that skew join optimization cannot split a bucket across tasks.
    joined_df = keyed_df.fillna("").repartition("key").join(offsets_df, "key", "left")
    sorted_df = joined_df.sortWithinPartitions(
        "key", F.asc_nulls_last("turn"), "role", "text"
    )
    sorted_df = sorted_df.select(
        "key.conv_id", "start", "stop", "length", "role", "text"
    )
    render_partition = partial(
        _render_parts, style=style, render=render, part_chars=part_chars
    )
    return _map_rows(sorted_df, render_partition, PART_COLUMNS)


def _digest_parts(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        chars = 0
        for part in conv_parts:
            chars += len(part["text"])
            for role, text in parse_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        digest = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            chars,
        )
        yield dict(zip(DIGEST_COLUMNS, digest))


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse and hash instruction template output for round-trip checks against the input turns.

    Returns one row per conversation with the count and SHA-256 of its turns (role, newline, text,
    newline), the length and SHA-256 of the unescaped text in its loss spans, and the length of the
    formatted text. Lengths are in code points. Single-part conversations need no shuffle. SHA-256
    is sequential, so the parts of a long conversation are streamed in order through one task.
    """
    split_df = parts.filter("NOT is_whole").repartition("conv_id")
    sorted_df = parts.filter("is_whole").union(
        split_df.sortWithinPartitions("conv_id", "first_turn")
    )
    return _map_rows(sorted_df, _digest_parts, DIGEST_COLUMNS)
