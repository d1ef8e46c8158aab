"""Corpus loading and the configuration for turning its documents into training data."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from claimflow.llm.bpe import Vocabulary
from claimflow.llm.mixing import plan_mix, round_robin_weights
from claimflow.sources.dataset import input_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHARDS = 24

_read_vocabulary = lru_cache(maxsize=1)(Vocabulary.read)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory: `documents`, `pages`, `conversations` or `embeddings`."""
    return spark.read.parquet(input_path(data_dir, name))


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return _read_vocabulary(Path(vocab_dir, VOCABULARY_FILE))


def plan_training_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a training mix with a budget of 1.5 times the corpus word count, using each document at most twice."""
    return plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS, size=size
    )
