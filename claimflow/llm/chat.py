"""Format conversations as training text with a loss mask, rendering each batch into a single byte buffer."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.arrays import (
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from claimflow.llm.resources import limit_arrow_batches

PART_TURNS = 512
PART_BYTES = 2**20

_UNNUMBERED_BLOCK = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a turn as `opening`, role, `separator`, text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the `<` of every marker, as in
    `<\/turn>`. This keeps content from being parsed as a marker and is reversible.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self):
        if len(set(self.markers)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in self.markers
        ):
            raise ValueError(
                "the markers must be three different names in angle brackets"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escaped(self, content: Column) -> Column:
        content = F.replace(content, F.lit("\\"), F.lit("\\\\"))
        for marker in self.markers:
            content = F.replace(content, F.lit(marker), F.lit(f"<\\{marker[1:]}"))
        return content

    def unescaped(self, content: str) -> str:
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in formatted.split(f"{self.closing}\n")[:-1]
        )
        split_turns = (turn.partition(self.separator) for turn in turns)
        return [
            (self.unescaped(role), self.unescaped(text))
            for role, _, text in split_turns
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = PART_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format conversation turns as training text with a loss mask.

    Reads `conv_id`, `turn`, `role` and `text`, and returns `conv_id`, `part`, `is_whole`, `text` and `loss_spans`.

    The loss mask has one span for the text of each turn whose role is in `loss_roles`: a `start` and an
    exclusive `end`, as UTF-8 byte offsets into `text`. A conversation usually fits in one row, with `is_whole`
    set. To spread very large conversations across tasks, a new part starts at each turn number that is a
    multiple of `part_turns` and after every `part_bytes` bytes. Concatenating the texts in `part` order gives
    the full conversation. A turn is never split.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicate rows are preserved.
    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batches(turns.sparkSession)
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    block = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(_UNNUMBERED_BLOCK))
    rows = turns.select(
        "conv_id", block.alias("block"), "turn", role.alias("role"), text.alias("text")
    )
    rows = rows.withColumn("is_turn", F.lit(True)).unionByName(
        _build_single_block_markers(rows), allowMissingColumns=True
    )

    turn_bytes = (
        F.octet_length("role") + F.octet_length("text") + len("".join(template.markers))
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "is_turn", F.asc_nulls_last("turn"), "role", "text"
    )
    preceding_bytes = F.sum(turn_bytes).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_last = F.lead("is_turn").over(block_window).isNull()
    turn = F.struct(
        "before",
        template.escaped(F.col("role")).alias("role"),
        template.escaped(F.col("text")).alias("text"),
        F.col("role").isin(*loss_roles).alias("is_trained"),
    )
    parts = (
        rows.withColumns(
            {"before": F.coalesce(preceding_bytes, F.lit(0)), "is_last": is_last}
        )
        .groupBy(
            "conv_id", "block", F.floor(F.col("before") / part_bytes).alias("piece")
        )
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("is_turn"), turn))).alias("turns"),
            (F.bool_or(~F.col("is_turn")) & F.bool_or("is_last")).alias("is_whole"),
        )
    )

    @F.arrow_udf(
        "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
    )
    def render_batch(conversations: pa.Array) -> pa.Array:
        return _render_conversations(conversations, template)

    part = F.struct("block", "piece")
    chats = parts.select(
        "conv_id", part.alias("part"), "is_whole", render_batch("turns").alias("chat")
    )
    return chats.select("conv_id", "part", "is_whole", "chat.*")


def _build_single_block_markers(turns: DataFrame) -> DataFrame:
    """Build a marker row for each single-block conversation. Shuffling markers with the turns avoids a join."""
    block_ranges = turns.groupBy("conv_id").agg(
        F.min("block").alias("block"), F.max("block").alias("last_block")
    )
    return block_ranges.where("block = last_block").select(
        "conv_id", "block", F.lit(False).alias("is_turn")
    )


def _render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    """Render a batch of conversations to text and loss spans.

    Each turn has five segments: opening, role, separator, text and closing. Offsets are computed from the
    segment lengths, and each segment type is written with one vectorised scatter.
    """
    turns = conversations.flatten()
    roles, role_offsets = to_bytes_and_offsets(turns.field("role"))
    texts, text_offsets = to_bytes_and_offsets(turns.field("text"))
    opening, separator, closing = (
        np.frombuffer(marker.encode(), np.uint8)
        for marker in (template.opening, template.separator, f"{template.closing}\n")
    )
    segment_sizes = (
        len(opening),
        np.diff(role_offsets),
        len(separator),
        np.diff(text_offsets),
        len(closing),
    )
    lengths = np.column_stack(np.broadcast_arrays(*segment_sizes))
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment, marker in ((0, opening), (2, separator), (4, closing)):
        output[starts[:, segment, None] + np.arange(len(marker))] = marker
    for segment, content in ((1, roles), (3, texts)):
        output[concat_ranges(starts[:, segment], lengths[:, segment])] = content

    turn_counts = conversations.value_lengths().to_numpy()
    row_offsets = offsets[len(segment_sizes) * lengths_to_offsets(turn_counts)]
    formatted = pa.StringArray.from_buffers(
        len(conversations), pa.array(row_offsets, pa.int32()).buffers()[1], buffer
    )

    is_trained = turns.field("is_trained").to_numpy(zero_copy_only=False)
    row_indices = np.repeat(np.arange(len(conversations)), turn_counts)[is_trained]
    span_starts = starts[is_trained, 3] - row_offsets[row_indices]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + lengths[is_trained, 3]], ["start", "end"]
    )
    loss_spans = to_list_array(
        spans, np.bincount(row_indices, minlength=len(conversations))
    )
    return pa.StructArray.from_arrays([formatted, loss_spans], ["text", "loss_spans"])
