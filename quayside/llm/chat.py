"""Render conversations as training text with a loss mask, using a compiled chat template."""

import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
)

from quayside.llm.tasks import iter_rows, batch_rows, map_partitions
from quayside.llm.templates import Template, compile_template

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

DEFAULT_CHAT_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start + escape_role(message.role) + '\n' }}
    {%- if message.role == trained_role -%}
        {% generation %}{{ escape(message.content) }}{% endgeneration %}
    {%- else -%}
        {{ escape(message.content) }}
    {%- endif -%}
    {{ turn_end + '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start + escape_role(trained_role) + '\n' }}{% endif -%}
"""

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

_PART_SCHEMA = "conv_id long, turns_before long, n_turns long, text string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    r"""Escape special-token prefixes: ``<|`` becomes ``<\|``, and already escaped prefixes get one more backslash."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def compile_chat_template(
    source: str = DEFAULT_CHAT_TEMPLATE, **constants: str | int | bool
) -> Template:
    """Compile a template with the escape functions and overridable constants used by ``DEFAULT_CHAT_TEMPLATE``."""
    defaults = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "escape": escape,
        "escape_role": quote,
    }
    return compile_template(
        source,
        {
            **defaults,
            "trained_role": "assistant",
            "add_generation_prompt": False,
            **constants,
        },
    )


def format_conversations(
    turns_df: DataFrame, template: Template, part_turns: int = 256
) -> DataFrame:
    """Render turns (``conv_id``, ``turn``, ``role``, ``text``) into ``text`` and ``loss_spans`` (code point offsets).

    Each conversation is split into parts so that no task has to hold or sort all of a very long conversation. There is
    one row per range of ``part_turns`` turn numbers, plus extra rows if a range contains more than ``part_turns``
    turns. Each part reports its ``n_turns``; concatenate parts in ``turns_before`` order to rebuild the conversation.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are all rendered. A null role or text
    is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored. Empty input
    produces empty output.
    """
    cleaned_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    range_no = expr(f"coalesce(turn DIV {part_turns}, {2**63 - 1})").alias("range_no")
    range_key = struct(col("conv_id").cast("long").alias("conv_id"), range_no)
    keyed_df = turns_df.select(range_key.alias("key"), "turn", *cleaned_cols)

    conv_window = Window.partitionBy("key.conv_id")
    range_counts_df = keyed_df.groupBy("key").count()
    range_offsets_df = range_counts_df.select(
        "key",
        (F.sum("count").over(conv_window.orderBy("key.range_no")) - col("count")).alias(
            "before_range"
        ),
        F.sum("count").over(conv_window).alias("total"),
    )
    position = (
        row_number().over(Window.partitionBy("key").orderBy("turn", "role", "text")) - 1
    )
    parts_df = (
        keyed_df.withColumn("position", position)
        .groupBy(
            "key", (col("position") - col("position") % part_turns).alias("before_part")
        )
        .agg(
            sort_array(collect_list(struct("position", "role", "text"))).alias("turns")
        )
        .join(range_offsets_df, "key")
        .selectExpr(
            "key.conv_id",
            "before_range + before_part AS turns_before",
            "total",
            "turns",
        )
    )
    render = partial(_render_parts, template=template)
    return map_partitions(
        parts_df, lambda batches: batch_rows(render(batches)), _PART_SCHEMA
    )


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Parse ``DEFAULT_CHAT_TEMPLATE`` output and compute per-conversation digests for validation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Hashing is order-dependent, so parts are streamed in sorted order.
    """
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turns_before"
    )
    return map_partitions(
        sorted_df, lambda batches: batch_rows(_compute_digests(batches)), _DIGEST_SCHEMA
    )


def _render_parts(
    batches: Iterator[pa.RecordBatch], template: Template
) -> Iterator[dict]:
    for part in iter_rows(batches):
        turns = [(turn["role"], turn["text"]) for turn in part["turns"]]
        turns_before = part["turns_before"]
        text, loss_spans = template.render(
            turns, turns_before, part["total"] - turns_before - len(turns)
        )
        yield {**part, "n_turns": len(turns), "text": text, "loss_spans": loss_spans}


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, parts in groupby(iter_rows(batches), itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in _TURN_PATTERN.findall(part["text"]):
                turns_hash.update(f"{unquote(role)}\n{unescape(text)}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                counts["loss_chars"] += len(text)
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }
