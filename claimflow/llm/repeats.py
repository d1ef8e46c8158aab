"""Remove long repeated passages from a corpus using suffix arrays (exact substring deduplication).

The suffix array of a whole corpus does not fit on one machine, so the suffixes are sharded first:

1. Split texts into spans so that equal substrings fall in spans with equal keys (`anchors`). Only keys
   and positions are shuffled. A key that occurs once has no repeat, which filters out most of the corpus.
2. For the remaining keys, extract each distinct span once, along with its copy count.
3. Shuffle spans by key. Each task packs whole keys into shards, sorts each shard's suffixes bucket by
   bucket (`suffix_array`) and finds repeats by comparing adjacent suffixes.
4. Process heavy keys that exceed a shard, such as a passage quoted by millions of documents, recursively
   with longer anchors. In the base case the anchor is the whole substring, so each key has one span.

Spans are treated as duplicates if their 128-bit digests match. Everything else is compared byte by byte.

Word-level repeats, regardless of byte length, are found by the same steps after encoding each word as a 32-bit
hash (`words`). Two passages that differ in one word have a one in four billion chance of a false match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from claimflow.llm.anchors import iter_anchored_spans
from claimflow.llm.arrays import to_bytes_and_offsets, to_list_array, concat_ranges
from claimflow.llm.columns import document_key, quote_columns, utf8
from claimflow.llm.resources import limit_arrow_batches, materialize_compressed
from claimflow.llm.suffix_array import find_repeated_starts
from claimflow.llm.words import CODE_BYTES, find_word_bounds, hash_words
from claimflow.operators.layout import unused_column_name
from claimflow.operators.lookup import join_lookup
from claimflow.session import SHUFFLE_PARTITIONS
from claimflow.storage.scratch import release

MIN_BYTES = 400
PASSAGE_WORDS = 50
SHARD_BYTES = 2**20

# Factor by which the number of spans per text grows at each recursion level.
_REFINEMENT_FACTOR = 16
_SPANS_PER_BATCH = 16_384
_SPANS_SCHEMA = "text_id binary, starts array<int>, count int, key long, digest binary, copies long, anchors long"
_CHUNKS_SCHEMA = "text_id binary, key long, copies long, heavy boolean, data binary"
_RUNS_SCHEMA = "text_id binary, runs array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add `removed_spans` (each text's maximal repeated byte ranges) and `kept_bytes` (the remainder) to `docs`.

    A UTF-8 byte is repeated if it is in a substring of `min_bytes` bytes that also occurs elsewhere, in the
    same row or another, overlapping or not. All occurrences are marked, including the first, and substrings
    never cross documents. Each span has a `start` and an exclusive `end`, as zero-based byte offsets.
    `shard_bytes` only controls partitioning and does not affect the result.

    If `min_words` is set, also add `repeated_words`: the maximal zero-based word ranges covered by a repeated
    passage of that many words, ignoring whitespace differences. This does not affect the other two columns.

    Null texts are treated as empty. Ids may be null or duplicated; duplicate rows count as repeats and are all
    returned. Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    spans_col = unused_column_name("spans", docs)
    words_col = unused_column_name("words", docs)
    annotated = _with_repeated_spans(
        docs, id_column, text, min_bytes, min_words, shard_bytes, (spans_col, words_col)
    )
    output_columns = {
        "removed_spans": F.col(spans_col),
        "kept_bytes": _remove_byte_spans(utf8(text), F.col(spans_col)),
    }
    if min_words is not None:
        output_columns["repeated_words"] = F.col(words_col)
    return annotated.withColumns(output_columns).drop(spans_col, words_col)


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each text, and drop rows that become empty.

    Partially covered characters are removed entirely, so texts stay valid UTF-8. Other columns and rows without
    repeats, including null and empty texts, are unchanged. If `min_words` is set, each `repeated_words` range is
    also removed, from its first word to its last. Both kinds of repeat are detected on the original input.
    """
    spans_col, words_col, cleaned_col = (
        unused_column_name(prefix, docs) for prefix in ("spans", "words", "kept")
    )
    annotated = _with_repeated_spans(
        docs, id_column, text, min_bytes, min_words, shard_bytes, (spans_col, words_col)
    )
    return (
        annotated.withColumn(
            cleaned_col,
            _remove_text_spans(utf8(text), F.col(spans_col), F.col(words_col)),
        )
        .where((F.octet_length(cleaned_col) > 0) | (F.octet_length(utf8(text)) == 0))
        .withColumn(text, F.when(F.col(text).isNotNull(), F.col(cleaned_col)))
        .drop(spans_col, words_col, cleaned_col)
    )


def _with_repeated_spans(
    docs: DataFrame,
    id_column: str,
    text: str,
    min_bytes: int,
    min_words: int | None,
    shard_bytes: int,
    output_names: tuple[str, str],
) -> DataFrame:
    """Add the repeated byte ranges and word ranges to `docs` as the two columns in `output_names`."""
    if min_bytes < 1:
        raise ValueError("a repeat must be at least one byte long")
    if min_words is not None and min_words < 1:
        raise ValueError("a passage must be at least one word long")
    limit_arrow_batches(docs.sparkSession)
    key_col = unused_column_name("key", docs)
    keyed_docs = docs.withColumn(key_col, document_key(id_column, text))
    texts = keyed_docs.select(
        F.col(key_col).alias("text_id"),
        F.lit(1).cast("long").alias("copies"),
        utf8(text).alias("data"),
    )
    byte_runs = _find_repeated_symbol_runs(texts, min_bytes, 1, shard_bytes)
    empty_runs = F.array().cast(byte_runs.schema["runs"].dataType)
    if min_words is None:
        all_runs = byte_runs.withColumn("words", empty_runs)
    else:
        word_runs = _find_repeated_symbol_runs(
            texts.mapInArrow(_encode_words, texts.schema),
            min_words,
            CODE_BYTES,
            shard_bytes,
        )
        all_runs = materialize_compressed(
            byte_runs.join(word_runs.toDF("text_id", "words"), "text_id", "full")
        )
        release(byte_runs, word_runs)
    run_columns = (F.coalesce(name, empty_runs).alias(name) for name in output_names)
    return join_lookup(
        keyed_docs, all_runs.toDF(key_col, *output_names), key_col, "left"
    ).select(*quote_columns(docs.columns), *run_columns)


def _find_repeated_symbol_runs(
    texts: DataFrame, min_symbols: int, symbol_bytes: int, shard_bytes: int
) -> DataFrame:
    """Materialize the `runs` of fixed-width symbols covered by a repeated substring of `min_symbols` symbols."""
    length = min_symbols * symbol_bytes
    runs = _find_repeat_start_runs(
        texts.where(F.octet_length("data") >= length),
        length,
        max(3 * length // 4, 1),
        shard_bytes,
    )

    def to_symbol_index(byte_offset: Column) -> Column:
        return F.ceil(byte_offset / symbol_bytes).cast("int")

    start_runs = F.transform(
        "runs",
        lambda run: _run_struct(to_symbol_index(run.start), to_symbol_index(run.end)),
    )
    aligned_runs = F.filter(start_runs, lambda run: run.start < run.end)
    extended_runs = F.transform(
        aligned_runs, lambda run: run.withField("end", run.end + (min_symbols - 1))
    )
    merged_runs = materialize_compressed(
        _merge_runs(runs.withColumn("runs", extended_runs))
    )
    release(runs)
    return merged_runs


def _find_repeat_start_runs(
    texts: DataFrame, length: int, reach: int, shard_bytes: int
) -> DataFrame:
    """Materialize the `runs` of offsets where repeated substrings start, omitting texts without repeats."""
    spans = materialize_compressed(
        texts.mapInArrow(partial(_split_into_spans, length, reach), _SPANS_SCHEMA)
    )
    is_heavy = (F.sum(F.col("count") + length) > shard_bytes) & F.lit(reach > 1)
    key_stats = spans.groupBy("key").agg(
        F.sum(F.col("anchors") * F.col("copies")).alias("places"),
        is_heavy.alias("heavy"),
    )
    repeated_keys = materialize_compressed(
        key_stats.where(F.col("places") > 1).drop("places")
    )
    chunks = materialize_compressed(
        _extract_distinct_chunks(
            texts, join_lookup(spans, repeated_keys, "key"), length
        )
    )

    light_chunks = chunks.where(~F.col("heavy")).repartition(
        SHUFFLE_PARTITIONS.of(texts.sparkSession), "key"
    )
    results = [
        materialize_compressed(
            light_chunks.sortWithinPartitions("key").mapInArrow(
                partial(_search_shards, length, shard_bytes), _RUNS_SCHEMA
            )
        )
    ]
    if not repeated_keys.where("heavy").isEmpty():
        heavy_chunks = chunks.where("heavy").select("text_id", "copies", "data")
        results.append(
            _find_repeat_start_runs(
                heavy_chunks, length, max(reach // _REFINEMENT_FACTOR, 1), shard_bytes
            )
        )
    release(repeated_keys, chunks)

    runs_by_digest = (results[0].union(results[1]) if results[1:] else results[0]).toDF(
        "digest", "runs"
    )

    def shift_runs(start: Column) -> Column:
        return F.transform(
            "runs", lambda run: _run_struct(start + run.start, start + run.end)
        )

    shifted_runs = F.flatten(
        F.collect_set(F.flatten(F.transform("starts", shift_runs)))
    )
    runs = materialize_compressed(
        _merge_runs(
            join_lookup(spans, runs_by_digest, "digest")
            .groupBy("text_id")
            .agg(shifted_runs.alias("runs"))
        )
    )
    release(spans, *results)
    return runs


def _extract_distinct_chunks(
    texts: DataFrame, spans: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each distinct span from one text that contains it, using the digest as its id."""
    distinct_spans = spans.groupBy("digest", "key", "heavy", "count").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("text_id", F.get("starts", 0).alias("start"))).alias("source"),
    )
    request = F.struct("digest", "key", "copies", "heavy", "source.start", "count")
    requests = distinct_spans.groupBy(F.col("source.text_id").alias("text_id")).agg(
        F.collect_list(request).alias("wanted")
    )
    source_texts = texts.join(requests.hint("merge"), "text_id").select(
        "text_id", "data", "wanted"
    )
    return source_texts.mapInArrow(partial(_extract_chunks, length), _CHUNKS_SCHEMA)


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_hashes = pa.array(
            hash_words(*to_bytes_and_offsets(batch["data"])), pa.binary()
        )
        yield pa.record_batch(
            {
                "text_id": batch["text_id"],
                "copies": batch["copies"],
                "data": word_hashes,
            }
        )


def _split_into_spans(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["data"])
        view = memoryview(data)
        for text_indices, starts, counts, keys, anchors in _coalesce_batches(
            iter_anchored_spans(data, offsets, length, reach)
        ):
            bounds = zip(
                starts.tolist(), (starts + counts + length - 1).tolist(), strict=True
            )
            digests = pa.array(
                [xxh3_128_digest(view[start:end]) for start, end in bounds]
            ).dictionary_encode()
            # A repetitive text contains the same span many times, so collect all its start offsets in one row.
            group_keys = text_indices * len(digests) + digests.indices.to_numpy()
            order = np.argsort(group_keys, kind="stable")
            _, first_indices, occurrences = np.unique(
                group_keys, return_index=True, return_counts=True
            )
            columns = {
                "text_id": batch["text_id"].take(text_indices[first_indices]),
                "starts": to_list_array(
                    (starts - offsets[text_indices])[order].astype(np.int32),
                    occurrences,
                ),
                "count": counts[first_indices].astype(np.int32),
                "key": keys[first_indices],
                "digest": digests.take(first_indices).dictionary_decode(),
                "copies": batch["copies"].to_numpy()[text_indices[first_indices]]
                * occurrences,
                "anchors": anchors[first_indices],
            }
            yield pa.record_batch(columns)


def _coalesce_batches(
    batches: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small column batches so that all but the last have at least `_SPANS_PER_BATCH` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= _SPANS_PER_BATCH:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, num_rows = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _extract_chunks(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(_deduplicate_by_text_id, batches):
        data, offsets = to_bytes_and_offsets(batch["data"])
        digests, keys, copies, is_heavy, starts, counts = (
            batch["wanted"].flatten().flatten()
        )
        absolute_starts = (
            offsets[pc.list_parent_indices(batch["wanted"]).to_numpy()]
            + starts.to_numpy()
        )
        bounds = zip(
            absolute_starts.tolist(),
            (absolute_starts + counts.to_numpy() + length - 1).tolist(),
            strict=True,
        )
        chunks = pa.array(
            [data[start:end].tobytes() for start, end in bounds], pa.binary()
        )
        yield pa.record_batch(
            {
                "text_id": digests,
                "key": keys,
                "copies": copies,
                "heavy": is_heavy,
                "data": chunks,
            }
        )


def _search_shards(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _rebatch_into_shards(batches, shard_bytes):
        data, offsets = to_bytes_and_offsets(shard["data"])
        counts = np.diff(offsets) - length + 1
        starts = concat_ranges(offsets[:-1], counts)
        # A deduplicated span with multiple copies is a repeat even without a match in the suffix array.
        has_copies = np.repeat(shard["copies"].to_numpy() > 1, counts)
        starts = starts[find_repeated_starts(data, starts, length)[starts] | has_copies]
        is_chunk_start = np.zeros(len(data), bool)
        is_chunk_start[offsets[:-1]] = True
        first_indices = np.flatnonzero(
            (np.diff(starts, prepend=-2) > 1) | is_chunk_start[starts]
        )
        chunk_indices = (
            np.searchsorted(offsets, starts[first_indices], side="right") - 1
        )
        run_starts = (starts[first_indices] - offsets[chunk_indices]).astype(np.int32)
        run_ends = run_starts + np.diff(first_indices, append=len(starts)).astype(
            np.int32
        )
        runs = pa.StructArray.from_arrays([run_starts, run_ends], ["start", "end"])
        matched_chunks, run_counts = np.unique(chunk_indices, return_counts=True)
        yield pa.record_batch(
            {
                "text_id": shard["text_id"].take(matched_chunks),
                "runs": to_list_array(runs, run_counts),
            }
        )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted chunks into shards of about `shard_bytes`, never splitting a key across shards."""
    buffer = None
    for batch in batches:
        buffer = _deduplicate_by_text_id(
            batch if buffer is None else pa.concat_batches([buffer, batch])
        )
        keys, (_, offsets) = buffer["key"].to_numpy(), to_bytes_and_offsets(
            buffer["data"]
        )
        key_boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        start = 0
        for end in key_boundaries[
            np.diff(offsets[key_boundaries] // shard_bytes, prepend=0) > 0
        ].tolist():
            yield buffer.slice(start, end - start)
            start = end
        buffer = buffer.slice(start)
    if buffer is not None:
        yield buffer


def _deduplicate_by_text_id(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first row per `text_id`, since duplicate document rows all join to the same chunk request."""
    _, first_indices = np.unique(
        rows["text_id"].dictionary_encode().indices.to_numpy(), return_index=True
    )
    return rows if len(first_indices) == rows.num_rows else rows.take(first_indices)


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent `runs`.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    bounds = runs.select(
        "text_id",
        F.sort_array("runs.start").alias("starts"),
        F.sort_array("runs.end").alias("ends"),
    )
    merged_starts = F.filter(
        starts,
        lambda start, index: F.coalesce(start > F.get(ends, index - 1), F.lit(True)),
    )
    merged_ends = F.filter(
        ends, lambda end, index: F.coalesce(F.get(starts, index + 1) > end, F.lit(True))
    )
    return bounds.select(
        "text_id", F.zip_with(merged_starts, merged_ends, _run_struct).alias("runs")
    )


def _run_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _remove_byte_spans(data: Column, byte_spans: Column) -> Column:
    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [
                b"".join(_iter_remaining_segments(text, spans, []))
                for text, spans in rows
            ],
            pa.binary(),
        )

    return remove_spans_udf(data, byte_spans)


def _remove_text_spans(data: Column, byte_spans: Column, word_spans: Column) -> Column:
    def clean_text(text: bytes, byte_runs: list[dict], word_runs: list[dict]) -> bytes:
        if not byte_runs and not word_runs:
            return text
        return b"".join(
            segment.decode(errors="ignore").encode()
            for segment in _iter_remaining_segments(text, byte_runs, word_runs)
        )

    @F.arrow_udf("binary")
    def remove_repeats_udf(
        texts: pa.Array, byte_runs: pa.Array, word_runs: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                clean_text,
                texts.to_pylist(),
                byte_runs.to_pylist(),
                word_runs.to_pylist(),
            ),
            pa.binary(),
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice per text.
    return remove_repeats_udf.asNondeterministic()(data, byte_spans, word_spans).cast(
        "string"
    )


def _iter_remaining_segments(
    text: bytes, byte_runs: list[dict], word_runs: list[dict]
) -> Iterator[bytes]:
    """Yield the segments of `text` not covered by `byte_runs` or `word_runs`."""
    removed_ranges = [(run["start"], run["end"]) for run in byte_runs]
    if word_runs:
        starts, ends = find_word_bounds(
            np.frombuffer(text, np.uint8), np.array([0, len(text)])
        )
        removed_ranges += [
            (starts[run["start"]], ends[run["end"] - 1]) for run in word_runs
        ]
    position = 0
    for start, end in sorted(removed_ranges):
        yield text[position:start]
        position = max(position, end)
    yield text[position:]
