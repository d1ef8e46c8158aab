"""Detect near-duplicate documents using SimHash fingerprints and exact search in vantage-point trees."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimflow.llm import vantage_tree
from claimflow.llm.arrays import union_sets
from claimflow.llm.columns import document_key, quote_columns, utf8
from claimflow.llm.partitioning import split_shards
from claimflow.llm.resources import limit_arrow_batches
from claimflow.operators.components import connected_components
from claimflow.operators.layout import unused_column_name
from claimflow.operators.lookup import join_lookup
from claimflow.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 32_768

_SEED = 42
_SHINGLES_PER_CHUNK = 65_536
_TREE_SAMPLE_SIZE = 16_384
_MIN_SAMPLES_PER_LEAF = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's id, `fingerprint` (a long) and `component_id`, the minimum id in its connected component.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes; a text shorter than a shingle counts as one shingle.
    All fingerprints within Hamming distance `max_distance` are linked, with no false negatives.
    `shard_size` only controls partitioning and does not affect the result.

    Null and blank texts have fingerprint 0, which is matched like any other. Each input row produces one
    output row, even if its id is null or duplicated; a group with only null ids has a null `component_id`.
    Other columns are ignored. Empty input produces empty output.
    """
    grouped = _assign_groups(
        docs, id_column, text_column, shingle_words, max_distance, shard_size
    )
    return grouped.select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    key_col = unused_column_name("key", docs)
    grouped = _assign_groups(
        docs, id_column, text_column, shingle_words, max_distance, shard_size
    )
    duplicate_keys = materialize(
        grouped.where(F.col("key") != F.col("first.key"))
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    canonical_docs = join_lookup(
        docs.withColumn(key_col, document_key(id_column, text_column)),
        duplicate_keys,
        key_col,
        "left_anti",
    )
    return canonical_docs.dropDuplicates([key_col]).select(quote_columns(docs.columns))


def _assign_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
    shard_size: int,
) -> DataFrame:
    """Return each row's `id`, `key` and `fingerprint`, with `first` identifying its group's canonical row."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    limit_arrow_batches(docs.sparkSession)
    fingerprinted = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            document_key(id_column, text_column).alias("key"),
            _fingerprint_column(text_column, shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so that each is a single search point, however many rows share it.
    sort_key = F.struct(F.col("id").isNull().alias("nameless"), "id", "key")
    points = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    components = _find_components(points, max_distance, shard_size)
    linked_points = materialize(
        join_lookup(
            points, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_by_component = linked_points.groupBy("component").agg(
        F.min("first").alias("first")
    )
    near_matches = join_lookup(
        linked_points.drop("first"), canonical_by_component, "component"
    ).select("fingerprint", "first")
    exact_matches = points.where(F.col("copies") > 1).select("fingerprint", "first")
    canonical_by_fingerprint = materialize(
        near_matches.union(exact_matches)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    return join_lookup(
        fingerprinted, canonical_by_fingerprint, "fingerprint", "left"
    ).withColumn("first", F.coalesce("first", sort_key))


def _fingerprint_column(text_column: str, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return simhash(utf8(text_column))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _find_components(
    points: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Find the connected components of close pairs, using at most one edge per fingerprint per shard.

    The top levels of the two trees partition the fingerprints into shards, and each shard's task builds its subtree.
    """

    def get_unsigned_fingerprints(table: pa.Table) -> np.ndarray:
        return table["fingerprint"].to_numpy().view(np.uint64)

    def fit(sample: pa.Table, total_rows: int) -> vantage_tree.Node | None:
        # Target a size below the limit so that few shards overshoot it slightly and need another split.
        leaf_size = max(
            0.7 * shard_size * sample.num_rows / total_rows,
            min(_MIN_SAMPLES_PER_LEAF, shard_size),
        )
        metrics = vantage_tree.get_split_metrics(
            sample["half"][0].as_py(), max_distance
        )
        return vantage_tree.build(
            np.sort(get_unsigned_fingerprints(sample)), metrics, leaf_size
        )

    def route(
        tree: vantage_tree.Node, table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        leaves = list(
            vantage_tree.iter_leaf_indices(tree, get_unsigned_fingerprints(table))
        )
        return np.concatenate(leaves), np.repeat(
            np.arange(len(leaves)), [len(leaf) for leaf in leaves]
        )

    def find_spanning_edges(table: pa.Table) -> pa.Table:
        table, roots = table.sort_by("fingerprint"), np.arange(table.num_rows)
        for left, right in vantage_tree.find_close_pairs(
            get_unsigned_fingerprints(table), table["half"][0].as_py(), max_distance
        ):
            union_sets(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(table.num_rows))
        return pa.table(
            {
                "src": table["fingerprint"].take(non_roots),
                "dst": table["fingerprint"].take(roots[non_roots]),
            }
        )

    points_by_half = points.select(
        "fingerprint", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")
    )
    initial_shards = points_by_half.withColumn("shard", F.col("half").cast("long"))
    with split_shards(
        initial_shards, "fingerprint", shard_size, _TREE_SAMPLE_SIZE, fit, route
    ) as shards:
        return connected_components(
            shards.groupBy("shard", "half").applyInArrow(
                find_spanning_edges, "src long, dst long"
            )
        )
