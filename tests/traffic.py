"""Helpers to collect Spark task and shuffle metrics and generate enough synthetic claims to measure them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import islice, takewhile
from random import Random

from pyspark.sql import DataFrame, SparkSession

from claimflow.storage.scratch import materialize
from tests.builders import make_bronze, make_claim
from tests.settings import LARGE_INPUT_SETTINGS

LARGE_UNSKEWED_SETTINGS = LARGE_INPUT_SETTINGS | {
    "spark.claimflow.heavyKeyRows": "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
PADDING_LENGTH = 400


def make_wide_claims(
    spark: SparkSession, claim_numbers: Iterable[int], **overrides
) -> DataFrame:
    """Return materialized bronze rows, each with `PADDING_LENGTH` random characters to resist shuffle compression."""
    rows = (
        make_claim(
            f"C{number}",
            patient_id=f"P{number}",
            insurance_plan=random_padding(number),
            **overrides,
        )
        for number in claim_numbers
    )
    return materialize(make_bronze(spark, *rows).coalesce(1))


def random_padding(seed: int) -> str:
    return Random(seed).randbytes(PADDING_LENGTH // 2).hex()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter[str]]:
    """Collect task and shuffle metrics for the Spark jobs run inside the block.

    The yielded counter is populated only after the block exits, with `tasks` (completed tasks),
    `shuffled` (shuffle bytes written) and `rows` (shuffle records written).
    """
    metrics = Counter()
    baseline_stage_id = max(
        (stage.stageId() for stage in islice(_latest_stages(spark), 1)), default=-1
    )
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > baseline_stage_id, _latest_stages(spark)
    ):
        metrics["tasks"] += stage.numCompleteTasks()
        metrics.update(
            shuffled=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )


def _latest_stages(spark: SparkSession) -> Iterator:
    jvm_spark_context = spark._jsc.sc()
    jvm_spark_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_spark_context.statusStore()
        .stageList(None, False, False, no_quantiles, [])
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()
