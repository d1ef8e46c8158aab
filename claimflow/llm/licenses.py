"""Licence notice detection using a positional inverted index of rare words. No Python runs on the executors.

1. Tokenize the documents in one pass, keeping only the positions of words in the notice vocabulary.
2. Compute each word's IDF over the corpus, and index each notice by its two rarest mandatory words and
   their offsets.
3. Derive a candidate start position from each posting hit, and keep those on which all postings agree.
4. Verify that every mandatory phrase appears at its expected offset from the candidate start.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.license_notices import KEY_PHRASES, STANDARD_NOTICES, Notice
from claimflow.llm.resources import materialize_compressed
from claimflow.operators.lookup import join_lookup

# Matches runs of digits, a-z and non-ASCII characters. Apply after lowercasing A-Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Limits the broadcast postings table to a few MB.
MAX_NOTICE_WORDS = 100_000

_POSTINGS_PER_NOTICE = 2
_MATCHES_SCHEMA = (
    "array<struct<start: long, notice: int, label: string, score: double>>"
)


class _Word(NamedTuple):
    text: str
    offset: int
    is_mandatory: bool


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = KEY_PHRASES + STANDARD_NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_words` and all licence notice `matches`, sorted by position.

    Each match contains `start` (the zero-based word position, negative if the text begins partway through
    the notice), `notice` (the index into `notices`), `label` and `score` (the IDF-weighted fraction of the
    notice's words that match, at most 1). Match positions do not depend on the rest of the corpus.

    Null and empty texts have no words or matches. The output has one row per input row, even for null or
    duplicate ids. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenized_notices = [_tokenize_notice(notice) for notice in notices]
    if not 0 < sum(map(len, tokenized_notices)) <= MAX_NOTICE_WORDS:
        raise ValueError(f"the notices must have 1 to {MAX_NOTICE_WORDS} words in all")
    vocabulary = sorted({word.text for words in tokenized_notices for word in words})
    indexed_docs = materialize_compressed(
        _index_documents(docs, id_column, text_column, vocabulary)
    )
    postings = _build_postings(
        docs.sparkSession,
        notices,
        tokenized_notices,
        _compute_idf(indexed_docs, vocabulary),
    )
    match = F.struct("start", "notice", "label", "score")
    matches_df = (
        _verify_matches(indexed_docs, postings)
        .groupBy("file")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    matches = F.coalesce(
        F.col("matches").cast(_MATCHES_SCHEMA), F.array().cast(_MATCHES_SCHEMA)
    )
    joined_df = join_lookup(
        indexed_docs, materialize_compressed(matches_df), "file", "left"
    )
    return joined_df.select(
        F.col("id").alias(id_column), "n_words", matches.alias("matches")
    )


def _tokenize_notice(notice: Notice) -> list[_Word]:
    phrases = re.split("[{}]", notice.wording.encode().lower().decode())
    words = [
        (word, index % 2 == 1)
        for index, phrase in enumerate(phrases)
        for word in re.findall(WORD_PATTERN, phrase)
    ]
    if not any(is_mandatory for _, is_mandatory in words):
        raise ValueError(f"the notice {notice.wording!r} has no mandatory phrase")
    return [
        _Word(word, offset, is_mandatory)
        for offset, (word, is_mandatory) in enumerate(words)
    ]


def _index_documents(
    docs: DataFrame, id_column: str, text_column: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Assign each row a surrogate key `file` and list its vocabulary `hits` as (`word`, `position`) structs."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lower_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tokenized_df = docs.select(
        F.col(id_column).alias("id"),
        F.regexp_extract_all(lower_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    hits = F.transform(
        "words",
        lambda word, pos: F.when(
            word.isin(*vocabulary), F.struct(word.alias("word"), pos.alias("position"))
        ),
    )
    return tokenized_df.select(
        F.monotonically_increasing_id().alias("file"),
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.array_compact(hits).alias("hits"),
    )


def _compute_idf(
    indexed_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute smoothed IDF over all documents, collecting at most one row per vocabulary word."""
    words_df = indexed_docs.select(
        F.explode(F.array_distinct("hits.word")).alias("word")
    )
    doc_frequencies = dict(words_df.groupBy("word").count().collect())
    num_docs = indexed_docs.count()
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_frequencies.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    spark: SparkSession,
    notices: Sequence[Notice],
    tokenized_notices: Sequence[list[_Word]],
    idf: Mapping[str, float],
) -> DataFrame:
    """Index each notice by its rarest mandatory words, so every true match hits all of its postings."""
    rows = []
    for notice_index, (notice, words) in enumerate(
        zip(notices, tokenized_notices, strict=True)
    ):
        mandatory_words = [word for word in words if word.is_mandatory]
        rarest_words = sorted(mandatory_words, key=lambda word: -idf[word.text])[
            :_POSTINGS_PER_NOTICE
        ]
        total_idf = sum(idf[word.text] for word in words)
        template = {
            "notice": notice_index,
            "label": notice.label,
            "n_posted": len(rarest_words),
            "words": [word.text for word in words],
            "weights": [idf[word.text] / total_idf for word in words],
            "mandatory": [word.offset for word in mandatory_words],
        }
        rows += [
            {"word": word.text, "offset": word.offset, **template}
            for word in rarest_words
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _verify_matches(indexed_docs: DataFrame, postings: DataFrame) -> DataFrame:
    hits = indexed_docs.select(
        "file", "hits", F.posexplode("hits").alias("index", "hit")
    )
    posting_hits = hits.join(F.broadcast(postings), F.col("hit.word") == F.col("word"))
    start = F.col("hit.position") - F.col("offset")
    # A word within n positions of this hit is also within n hits of it, so this slice covers the notice.
    nearby_hits = F.slice(
        "hits",
        (F.greatest(F.col("index") - F.col("offset"), F.lit(0)) + 1).cast("int"),
        F.size("words"),
    )
    candidates = (
        posting_hits.select(
            "file",
            "notice",
            "n_posted",
            start.alias("start"),
            nearby_hits.alias("nearby"),
        )
        .groupBy("file", "notice", "n_posted", "start")
        .agg(F.count("*").alias("n_found"), F.any_value("nearby").alias("nearby"))
        .where(F.col("n_found") == F.col("n_posted"))
    )

    def get_matching_offset(hit):
        offset = (hit.position - F.col("start")).cast("int")
        return F.when(F.get("words", offset) == hit.word, offset)

    templates = postings.select(
        "notice", "label", "words", "weights", "mandatory"
    ).distinct()
    aligned_df = candidates.join(F.broadcast(templates), "notice")
    aligned_df = aligned_df.withColumn(
        "in_place", F.array_compact(F.transform("nearby", get_matching_offset))
    )
    score = F.aggregate(
        "in_place", F.lit(0.0), lambda acc, offset: acc + F.get("weights", offset)
    )
    return aligned_df.where(
        F.size(F.array_except("mandatory", "in_place")) == 0
    ).withColumn("score", F.round(score, 9))
