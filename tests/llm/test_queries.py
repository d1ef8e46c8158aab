"""Check the corpus queries and pipeline on the sample tables against brute-force results or held-out labels."""

import html
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimflow.llm import queries
from claimflow.llm.corpus import read_corpus
from claimflow.storage.scratch import materialize
from tests.compare import physical_plan, collect_rows
from tests.llm import brute_force
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    make_documents,
    prose,
    with_colliding_columns,
)

pytestmark = pytest.mark.slow


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def digest(data):
    return sha256(data).hexdigest()


def run_stages(spark, docs):
    """Run the pipeline and return each stage's input rows, followed by the final output rows."""
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    return [df.orderBy("doc_id").collect() for df in results]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in table(sample_dir, "documents"))
    )


def test_simhash_groups(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force.simhash_groups(texts)
    ]
    assert collect_rows(queries.simhash_groups(spark, sample_dir)) == expected


def test_page_texts(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_rows(queries.page_texts(spark, sample_dir)) == sorted(expected)


def test_token_round_trip(spark, sample_dir, texts, tiktoken_encoding):
    token_ids = {
        doc_id: tiktoken_encoding.encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    result = queries.token_round_trip(spark, sample_dir)
    assert physical_plan(result).count("bpe_encode(") == 1
    assert collect_rows(result) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            digest(",".join(map(str, token_ids[doc_id])).encode()),
            digest(text.encode()),
        )
        for doc_id, text in texts.items()
    ]


def test_repeated_passages(spark, sample_dir, texts):
    expected = brute_force.repeats(list(texts.values()), 400)
    word_counts = (
        sum(end - start for start, end in spans)
        for spans in brute_force.repeated_words(list(texts.values()), 50)
    )
    assert collect_rows(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            digest(kept_bytes),
            word_count,
        )
        for (doc_id, text), (spans, kept_bytes), word_count in zip(
            texts.items(), expected, word_counts, strict=True
        )
    ]


def test_document_quality_matches_held_out_labels(spark, sample_dir, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: brute_force.base_counts(text) for doc_id, text in texts.items()
    }
    eval_labels = [
        label
        for label in table(sample_dir, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    assert sum(
        rows_by_id[label["doc_id"]].kept == label["quality"] for label in eval_labels
    ) >= 0.99 * len(eval_labels)


def test_source_mix(spark, sample_dir, texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    sources = {row["doc_id"]: row["source"] for row in table(sample_dir, "documents")}
    source_groups = [
        [row for row in rows if sources[row.doc_id] == name]
        for name in sorted(set(sources.values()))
    ]
    assert sum(group[0].target for group in source_groups) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    target_per_weight = max(
        group[0].target / (3, 1, 2)[index % 3]
        for index, group in enumerate(source_groups)
    )
    for index, group in enumerate(source_groups):
        target = group[0].target
        fraction = group[0].target / group[0].source_size % 1
        assert target == pytest.approx(
            min(
                2 * sum(row.size for row in group),
                target_per_weight * (3, 1, 2)[index % 3],
            )
        )
        stddev = (fraction * (1 - fraction) * sum(row.size**2 for row in group)) ** 0.5
        assert abs(sum(row.taken for row in group) - target) <= 4 * stddev
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)


def test_license_labels(spark, sample_dir, texts):
    rows = queries.license_labels(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, matches = texts[row.doc_id], brute_force.key_phrases(texts[row.doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (
            len(brute_force.license_words(text)),
            len(matches),
            first,
            last,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)
        assert ("mit" in row.labels.split(",")) == (
            "mit license" in " ".join(brute_force.license_words(text))
        )


def test_shard_layout(spark, sample_dir, texts):
    rows = collect_rows(queries.shard_layout(spark, sample_dir))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert [row[:4] for row in rows] == [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows")
        for doc_id, data in encoded.items()
    ]
    assert sorted(24 * slot + shard for *_, shard, slot, _ in rows) == list(
        range(len(texts))
    )


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tiktoken_encoding
):
    raw, filtered, deduplicated, trimmed, mixed, encoded = run_stages(
        spark, read_corpus(spark, sample_dir)
    )
    assert set(filtered) < set(raw) and not any(
        brute_force.base_counts(row.text)[-1] for row in filtered
    )
    groups = brute_force.simhash_groups({row.doc_id: row.text for row in filtered})
    assert deduplicated == [
        row
        for row, (_, _, group_id) in zip(filtered, groups, strict=True)
        if row.doc_id == group_id
    ]
    remaining_texts = brute_force.without_repeats(
        [row.text for row in deduplicated], 400, 50
    )
    expected = [
        (row.doc_id, text, len(text))
        for row, text in zip(deduplicated, remaining_texts, strict=True)
        if text
    ]
    assert [(row.doc_id, row.text, row.n_chars) for row in trimmed] == expected
    assert set(mixed) <= set(trimmed) and set(Counter(mixed).values()) == {1, 2}
    assert [row.token_ids for row in encoded] == [
        tiktoken_encoding.encode_ordinary(row.text) for row in mixed
    ]
    assert all(row.round_trips for row in encoded)


def test_stages_handle_edge_case_rows_and_colliding_columns(spark):
    rows = [
        (1, prose(1, 30_000), None),
        (None, prose(2, 50), "a"),
        *[(3, prose(3, 50), "a")] * 2,
        (4, None),
        (5, ""),
    ]
    docs = make_documents(spark, rows).selectExpr("*", "CAST(NULL AS long) AS n_chars")
    *_, encoded = run_stages(
        spark,
        with_colliding_columns(docs, "size", "copies", "copy", "kept", "document"),
    )
    assert {row.doc_id for row in encoded} == {None, 1, 3} and Counter(
        row.doc_id for row in encoded
    )[3] == 2
    assert_colliding_columns_intact(encoded)


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_removes_repeated_50_word_passage_under_400_bytes(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = make_documents(
        spark,
        [(1, f"a {passage} b"), (2, f"c {passage} d"), (3, passage), (4, passage[3:])],
    )
    result = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert {row.doc_id: row.text for row in result.collect()} == {
        1: "a  b",
        2: "c  d",
        4: passage[3:],
    }
