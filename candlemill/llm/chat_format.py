"""Format conversations as training text, with the spans used to compute the model's loss.

Spark orders and indexes the turns, and a compiled template renders them. Each conversation is split
into parts with a bounded number of turns, so no task has to hold a long conversation in memory.
Concatenating the parts gives the full text.
"""

import hashlib
import itertools
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from candlemill.llm.arrays import Batches, split_batches_by_bytes
from candlemill.llm.chat_template import TemplateError, Turn, compile_template
from candlemill.llm.corpus import sanitise_text
from candlemill.operators.groups import GROUP_SIZE
from candlemill.operators.ranking import POSITION, with_position

TURNS_PER_PART = 256

INSTRUCT_TEMPLATE_SOURCE = """
{{- bos_token -}}
{%- for message in messages -%}
  {%- if message.role == "user" -%}
    [INST]{{ message.content }}[/INST]
  {%- elif message.role == "assistant" -%}
    [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
  {%- else -%}
    [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/TEXT]
  {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt -%} [REPLY] {%- endif -%}
"""
INSTRUCT_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
)

_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[REPLY\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/TEXT\]",
    re.DOTALL,
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


class ChatTemplate:
    """A compiled chat template that escapes control tokens in roles and message text.

    Tokens are matched case-insensitively and escaped by inserting a backslash after the first
    character. An already escaped token gets one more backslash. All other text is unchanged, and
    `unescape` is the exact inverse.
    """

    def __init__(
        self, source: str, control_tokens: Sequence[str], constants: Mapping[str, Any]
    ):
        reserved_chars = {"\\", *(token[:1].lower() for token in control_tokens)}
        if any(
            len(t) < 2 or t[0] == "\\" or reserved_chars & set(t[1:].lower())
            for t in control_tokens
        ):
            raise TemplateError(
                "a control string needs two characters, no backslash, "
                "and no character after its first that begins a control string"
            )
        self._render_turn = compile_template(source, constants)
        lookarounds = (
            rf"(?<={re.escape(t[0])})(?=\\*{re.escape(t[1:])})" for t in control_tokens
        )
        escape_pattern = f"(?:{'|'.join(lookarounds) or '(?!)'})"
        self._plain = re.compile(escape_pattern, re.IGNORECASE)
        self._escaped = re.compile(rf"{escape_pattern}\\", re.IGNORECASE)
        self._openers = re.compile(
            f"[{re.escape(''.join(reserved_chars))}]", re.IGNORECASE
        )

    def escape(self, text: str) -> str:
        """Escape every control token in the text."""
        return self._plain.sub(r"\\", text) if self._openers.search(text) else text

    def unescape(self, text: str) -> str:
        """Reverse `escape` and return the original text."""
        return self._escaped.sub("", text) if "\\" in text else text

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        start_index: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) pairs and return the text and its loss spans in code points.

        By default, ``turns`` is a whole conversation. To render a slice, pass the index of its
        first turn as ``start_index`` and the conversation length as ``total_turns``.
        """
        total_turns = len(turns) if total_turns is None else total_turns
        pieces = []
        for index, (role, content) in enumerate(turns, start_index):
            escaped = self.escape(role), self.escape(content)
            turn = Turn(
                *escaped, index, total_turns, index == 0, index == total_turns - 1
            )
            pieces += self._render_turn(turn)
        end_offsets = itertools.accumulate(len(text) for text, _ in pieces)
        spans = [
            (end - len(text), end)
            for (text, generated), end in zip(pieces, end_offsets)
            if generated
        ]
        return "".join(text for text, _ in pieces), spans


def build_instruct_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a template that delimits turns of any role and marks assistant text as loss spans."""
    constants = {"bos_token": "<s>", "eos_token": "</s>"}
    constants["add_generation_prompt"] = add_generation_prompt
    return ChatTemplate(INSTRUCT_TEMPLATE_SOURCE, INSTRUCT_CONTROL_TOKENS, constants)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a zero-based ``part``, ``text``, and ``loss_spans`` with the ``start`` and
    ``stop`` offsets of generated text within the part. Each input row is one turn; duplicates are
    kept. Turns are ordered by ``turn`` with nulls last, and ties are broken by role and text. A
    null role or text is treated as an empty string. Rows with a null ``conv_id`` are dropped.
    """

    @F.arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render_parts(parts: pa.Array, turn_counts: pa.Array) -> pa.Array:
        def render_part(part: list[dict], total_turns: int) -> tuple:
            messages = [(turn["role"], turn["text"]) for turn in part]
            return template.render(messages, part[0]["index"], total_turns)

        return pa.array(
            [render_part(p.as_py(), n.as_py()) for p, n in zip(parts, turn_counts)],
            _RENDERED_TYPE,
        )

    sanitised_cols = (sanitise_text(name).alias(name) for name in ("role", "text"))
    valid_df = turns_df.select("conv_id", "turn", *sanitised_cols).dropna(
        subset="conv_id"
    )
    indexed_df = with_position(
        valid_df, ["conv_id"], [F.isnull("turn"), "turn", "role", "text"]
    )
    index = (F.col(POSITION) - 1).alias("index")
    parts_df = indexed_df.groupBy(
        "conv_id", F.floor(index / turns_per_part).alias("part")
    ).agg(
        F.sort_array(F.collect_list(F.struct(index, "role", "text"))).alias("turns"),
        F.max(GROUP_SIZE).alias("length"),
    )
    rendered_df = parts_df.select(
        "conv_id", "part", render_parts("turns", "length").alias("rendered")
    )
    return rendered_df.select("conv_id", "part", "rendered.*")


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and checksums to reconcile formatted conversations with their source.

    The input must be rendered with the template from `build_instruct_template`. For each
    ``conv_id``, returns ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and
    text; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and
    ``formatted_chars``. Parts are streamed in order because a digest must be computed sequentially.
    """
    template = build_instruct_template()

    def audit_partition(batches: Batches) -> Batches:
        parts = (
            part
            for batch in split_batches_by_bytes(batches, "text")
            for part in batch.to_pylist()
        )
        conversations = itertools.groupby(parts, operator.itemgetter("conv_id"))
        audit_rows = (
            _audit_conversation(conv_id, conv_parts, template)
            for conv_id, conv_parts in conversations
        )
        for chunk in itertools.batched(audit_rows, 1000):
            yield pa.RecordBatch.from_pylist(list(chunk))

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(audit_partition, _AUDIT_SCHEMA)


def _audit_conversation(
    conv_id: int, parts: Iterator[dict], template: ChatTemplate
) -> dict[str, Any]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn_match in _INSTRUCT_TURN_PATTERN.finditer(part["text"]):
            role = (
                turn_match["role"]
                if turn_match.lastgroup == "other"
                else turn_match.lastgroup
            )
            for field in (role, turn_match[turn_match.lastgroup]):
                turns_digest.update(f"{template.unescape(field)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["stop"]])
            loss_digest.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
