"""Format conversation turns as training text with a loss mask, using vectorised Arrow buffer operations."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.llm.batches import (
    Batches,
    find_group_starts,
    map_batches,
    lengths_to_offsets,
    rebatch_by_group,
)
from labelmill.llm.documents import sanitise_utf8
from labelmill.operators.grouping import flag_likely_members

# Digests are computed over parts of this many turns, so no task holds a very long conversation in memory.
TURNS_PER_DIGESTED_PART = 256

_PART_KEY = ("conv_id", "part")
_FORMATTED_SCHEMA = "conv_id bigint, part bigint, n_turns bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
# To compute positions, a conversation's turns are sorted within buckets of 256 turn numbers.
_TURN_BUCKET_EXPR = f"coalesce(turn DIV 256, {2**63 - 1})"
# Scatter indices use eight times the memory of the bytes they copy, so copy in chunks of this size.
_SCATTER_BYTES = 1 << 20
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``open_role``, the role, ``close_role``, the text and ``end_turn``.

    These markers and the ``reserved`` strings are control strings. Within a role or text, each is escaped with a
    backslash after its first character, and backslashes are doubled, so content cannot inject a fake turn.
    """

    open_role: str = "<|"
    close_role: str = "|>\n"
    end_turn: str = "</s>\n"
    reserved: tuple[str, ...] = ("|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        for marker in (self.close_role, self.end_turn):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} overlaps itself, so the end of a text could be taken for it"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.open_role, self.close_role, self.end_turn, *self.reserved)

    def escape(self, text: Column | str) -> Column:
        control_pattern = "|".join(
            rf"\Q{control}\E" for control in self.control_strings
        )
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into the original (role, text) pairs."""
        pattern = "(?s){}(.*?){}(.*?){}".format(
            *map(re.escape, (self.open_role, self.close_role, self.end_turn))
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(pattern, formatted)
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as training text.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, the half-open code point ranges covering
    the text of ``trained_roles``. By default each conversation is one row with part 0, regardless of turn numbering.
    Setting ``turns_per_part`` splits it into parts of that many turns, which distributes very long conversations
    across tasks. Concatenating the texts in ``part`` order gives the full conversation.

    Null roles and texts are treated as empty, and texts are never truncated. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError(f"a part needs at least one turn, not {turns_per_part}")
    sanitised = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        sanitise_utf8("role").alias("role"),
        sanitise_utf8("text").alias("text"),
    )
    order = (F.asc_nulls_last("turn"), "role", "text")
    if turns_per_part is None:
        with_part = sanitised.withColumn("part", F.lit(0).cast("long"))
    else:
        with_part = _with_positions(sanitised, order).withColumn(
            "part", F.expr(f"position DIV {turns_per_part}")
        )
    escaped = (
        with_part.repartition(*_PART_KEY)
        .sortWithinPartitions(*_PART_KEY, *order)
        .select(
            *_PART_KEY,
            template.escape("role").alias("role"),
            template.escape("text").alias("text"),
            F.col("role").isin(list(trained_roles)).alias("trained"),
        )
    )

    def assemble_batches(batches: Batches) -> Batches:
        return (
            _assemble_parts(batch, template)
            for batch in rebatch_by_group(batches, _PART_KEY)
        )

    return map_batches(escaped, assemble_batches, _FORMATTED_SCHEMA)


def chat_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_chats`` and compute per-conversation digests to validate against the source.

    ``turns_sha256`` covers role, newline, text, newline of every parsed turn; ``loss_chars`` and ``loss_sha256``
    cover the unescaped text within the loss spans. Hashing cannot be parallelised, so parts are streamed in order.
    """
    return _compute_digests(
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        template,
    )


def round_trip_digests(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Run ``format_chats``, then ``chat_digests``. Only very long conversations are split and shuffled again."""
    turns = turns.select("conv_id", "turn", "role", "text")
    long_convs = (
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > TURNS_PER_DIGESTED_PART)
    )
    flagged = flag_likely_members(turns, long_convs, ["conv_id"], "is_long")
    short_digests = _compute_digests(
        format_chats(flagged.filter("NOT is_long"), template), template
    )
    long_parts = format_chats(
        flagged.filter("is_long"), template, turns_per_part=TURNS_PER_DIGESTED_PART
    )
    return short_digests.union(chat_digests(long_parts, template))


def _with_positions(turns: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add each turn's zero-based ``position``: its index in its bucket plus the turn count of preceding buckets."""
    bucketed = turns.withColumn("stretch", F.expr(_TURN_BUCKET_EXPR))
    key = ["conv_id", "stretch"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    ) - F.col("count")
    offsets = bucketed.groupBy(key).count().select(*key, bucket_offset.alias("earlier"))
    index_in_bucket = F.row_number().over(Window.partitionBy(key).orderBy(*order)) - 1
    return bucketed.join(offsets, key).withColumn(
        "position", F.col("earlier") + index_in_bucket
    )


def _assemble_parts(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    """Copy the five segments of every turn into one buffer and return each part as a slice of it."""
    open_role, close_role, end_turn = (
        pa.repeat(marker, len(turns))
        for marker in (template.open_role, template.close_role, template.end_turn)
    )
    segments = [open_role, turns["role"], close_role, turns["text"], end_turn]
    stride, text_index = len(segments), 3
    byte_offsets = lengths_to_offsets(
        np.column_stack([pc.binary_length(segment) for segment in segments]).ravel()
    )
    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )

    buffer = pa.allocate_buffer(byte_offsets[-1])
    for i, segment in enumerate(segments):
        _scatter(segment, byte_offsets[i:-1:stride], np.frombuffer(buffer, np.uint8))

    first_rows = find_group_starts(turns, _PART_KEY)
    bounds = np.append(first_rows, len(turns))
    texts = pa.LargeStringArray.from_buffers(
        len(first_rows), pa.py_buffer(byte_offsets[bounds * stride]), buffer
    )

    trained = turns["trained"].to_numpy(zero_copy_only=False)
    part_start = np.repeat(char_offsets[first_rows * stride], np.diff(bounds))
    edges = [
        (char_offsets[i::stride] - part_start)[trained]
        for i in (text_index, text_index + 1)
    ]
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(trained)[bounds],
        pa.StructArray.from_arrays(edges, ["start", "end"]),
    )

    keys = {key: turns[key].take(first_rows) for key in _PART_KEY}
    return pa.record_batch(
        {
            **keys,
            "n_turns": np.diff(bounds),
            "text": texts.cast(pa.string()),
            "loss_spans": spans,
        }
    )


def _scatter(strings: pa.Array, destinations: np.ndarray, target: np.ndarray) -> None:
    """Copy the bytes of each string into ``target`` at its offset in ``destinations``."""
    strings = strings.cast(pa.large_string())
    _, offset_buffer, byte_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    shifts = destinations - offsets[:-1]
    for start in range(offsets[0], offsets[-1], _SCATTER_BYTES):
        end = min(start + _SCATTER_BYTES, offsets[-1])
        indices = np.arange(start, end) + np.repeat(
            shifts, np.diff(offsets.clip(start, end))
        )
        target[indices] = np.frombuffer(byte_buffer, np.uint8, end - start, start)


def _compute_digests(sorted_parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def digest_batches(batches: Batches) -> Batches:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return map_batches(
        sorted_parts.select("conv_id", "text", "loss_spans"),
        digest_batches,
        _DIGEST_SCHEMA,
    )


def _digest_conversation(
    conv_id: int, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
