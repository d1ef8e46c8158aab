"""Round-trip audit of formatted conversations, used to verify that templating and loss masking are lossless."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.llm.chat import DEFAULT_TEMPLATE, ChatTemplate

_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4096


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only the output of `format_chats`.

    `turns_sha256` covers the role and text of every parsed turn, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans. Single-row conversations are
    processed without a shuffle. Hashing is order-dependent, so the parts of a longer conversation are streamed
    through a single task, one batch at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = groupby(parts, lambda part: part["conv_id"])
        audits = (
            {"conv_id": conv_id, **_compute_audit_metrics(group, template)}
            for conv_id, group in conversations
        )
        while rows := list(islice(audits, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    multipart = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered = formatted.where("is_whole").unionByName(multipart)
    return ordered.select("conv_id", "text", "loss_spans").mapInArrow(
        audit_partition, schema
    )


def _compute_audit_metrics(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        text_bytes = part["text"].encode()
        for span in part["loss_spans"]:
            loss_text = template.unescaped(
                text_bytes[span["start"] : span["end"]].decode()
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
