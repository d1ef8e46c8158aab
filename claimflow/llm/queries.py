"""Queries that run each operator on a full corpus table, summarizing large outputs as counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import bpe, corpus
from claimflow.llm.columns import utf8, word_count
from claimflow.llm.corpus import read_corpus
from claimflow.llm.embeddings import find_near_duplicate_vectors
from claimflow.llm.html_text import extract_main_text
from claimflow.llm.license_notices import KEY_PHRASES, STANDARD_NOTICES
from claimflow.llm.licenses import scan_licenses
from claimflow.llm.mixing import explode_copies
from claimflow.llm.quality import score_quality
from claimflow.llm.repeats import PASSAGE_WORDS, find_repeats
from claimflow.llm.sharding import assign_shards
from claimflow.llm.simhash import find_near_duplicate_groups
from claimflow.storage.scratch import materialize

_ID_BYTES = 8


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = corpus.training_vocabulary(tokenizer_dir)
    decoded_df = bpe.decode(
        bpe.encode(read_corpus(spark, data_dir), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate spans of at least 400 bytes and a digest of the remaining bytes.

    `n_passage_words` counts words in duplicate spans of at least 50 words, which are often shorter than 400 bytes.
    """
    num_bytes = F.octet_length(utf8("text")).cast("long")
    num_passage_words = F.aggregate(
        "repeated_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return find_repeats(read_corpus(spark, data_dir), min_words=PASSAGE_WORDS).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        num_passage_words.alias("n_passage_words"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its group and the audited search recall."""
    groups = find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
    return groups.rows.withColumn("audited_recall", F.lit(groups.recall))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter flags and probability of being good quality."""
    scored_df = score_quality(read_corpus(spark, data_dir), keep=["doc_id"]).docs
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    doc_sizes = materialize(
        read_corpus(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan = corpus.plan_training_mix(doc_sizes, F.col("size"))
    sampled_sizes = (
        explode_copies(plan).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    )
    return plan.join(sampled_sizes, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, highest match score, and first and last key phrase positions."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{matches_column}.label")), ","
        )

    matches_df = scan_licenses(
        read_corpus(spark, data_dir), KEY_PHRASES + STANDARD_NOTICES
    )
    return matches_df.withColumn(
        "base", F.filter("matches", lambda match: match.notice < len(KEY_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, checksum and position across 24 shuffled shards of equal length."""
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.octet_length(utf8("text")).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
    )
    return assign_shards(records, corpus.SHARDS, order=records.columns).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
