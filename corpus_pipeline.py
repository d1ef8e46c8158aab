"""Corpus preprocessing pipeline: quality filtering, document and passage deduplication, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Documents have
`doc_id`, `text`, `source` and `n_chars`; any other columns pass through. Every stage accepts texts of any
length and null or duplicate IDs, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import bpe, corpus
from claimflow.llm.columns import quote_columns, utf8
from claimflow.llm.mixing import explode_copies
from claimflow.llm.quality import drop_low_quality
from claimflow.llm.repeats import PASSAGE_WORDS, remove_repeats
from claimflow.llm.resources import materialize_compressed
from claimflow.llm.simhash import drop_near_duplicates
from claimflow.storage.scratch import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are preserved."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Identical rows collapse to one, null IDs sort last, and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes or 50 words, drop emptied documents and recompute `n_chars`.

    Null and empty input texts pass through unchanged. Identical rows count as duplicates of each other.
    """
    return remove_repeats(docs, min_words=PASSAGE_WORDS).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. A document sampled twice yields two identical rows.

    A null source is its own group, a null text counts as zero words, and rows with the same ID share one random draw.
    """
    packed_df = docs.select(
        "doc_id",
        "source",
        "text",
        F.struct(*quote_columns(docs.columns)).alias("document"),
    )
    return explode_copies(corpus.plan_training_mix(packed_df)).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (whether the tokens decode to the original text).

    Null and empty texts yield no tokens, and duplicate rows are preserved. Input columns with these output
    names are overwritten, and any `decoded` column is dropped.
    """
    vocabulary = corpus.training_vocabulary()
    encoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == utf8("text"),
    }
    return encoded_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = corpus.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_compressed(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
