from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimflow.llm.sharding import assign_shards, permute_index, write_shards
from tests.compare import collect_columns
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    make_documents,
    with_colliding_columns,
)


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1000, 10_001])
def test_permute_index_is_bijective(spark, count):
    assert collect_columns(
        spark.range(count).select(permute_index(F.col("id"), count, 7).alias("to")),
        "to",
    ) == list(range(count))


def test_permute_index_does_not_overflow_at_one_trillion_rows(spark):
    count = 10**12 + 1
    permuted = collect_columns(
        spark.range(count - 100, count).select(
            permute_index(F.col("id"), count).alias("to")
        ),
        "to",
    )
    assert (
        len(set(permuted)) == 100
        and 0 <= permuted[0] < count / 10 < 0.9 * count < permuted[-1] < count
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs = spark.range(2000).toDF("doc_id")
    assignments = collect_columns(assign_shards(docs, 24), "doc_id", "shard", "slot")
    assert assignments == collect_columns(
        assign_shards(docs.repartition(7), 24), "doc_id", "shard", "slot"
    )
    assert assignments != collect_columns(
        assign_shards(docs, 24, seed=1), "doc_id", "shard", "slot"
    )
    assert np.abs(np.corrcoef(np.array(assignments).T)[0, 1:]).max() < 0.08


def test_null_and_duplicate_rows_fill_shards_evenly_without_gaps(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(1, "same")] * 60
        + [(None, None)] * 20
        + [(doc_id, "") for doc_id in range(22)]
        + [(5, "x" * 10**6)]
    )
    result = assign_shards(
        with_colliding_columns(make_documents(spark, rows), "shard", "slot"), 4
    ).collect()
    assert Counter((row.shard, row.slot) for row in result) == Counter(
        (i % 4, i // 4) for i in range(103)
    )
    assert_colliding_columns_intact(result)


def test_written_shards_are_in_slot_order(spark, path):
    write_shards(assign_shards(spark.range(50).toDF("doc_id"), 3), path)
    files = sorted(Path(path, "shard=2").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(16))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 24).collect() == []
