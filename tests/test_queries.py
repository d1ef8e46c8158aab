"""Compare each named query with its reference SQL on sample data, edge cases and empty tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from claimflow.registry import QUERIES
from claimflow.sources.files import NoFilesError
from claimflow.specs import has_sql
from claimflow.storage.scratch import materialize
from tests.compare import assert_matches_sql, physical_plan
from tests.settings import LARGE_INPUT_SETTINGS

SETTINGS = {
    "sample_dir": {},
    "odd_dir": LARGE_INPUT_SETTINGS
    | {"spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty_dir": {},
}
CASES = [
    (name, dir_fixture)
    for name in filter(has_sql, QUERIES)
    for dir_fixture in SETTINGS
    if (name, dir_fixture) != ("daily_claims_run", "empty_dir")
]

CASE_SETTING = "spark.claimflow.testCase"
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InArrow",
    "InPandas",
)

pytestmark = pytest.mark.slow


def unscalable_operators(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return {operator for operator in UNSCALABLE_OPERATORS if operator in plan}


def compare_with_sql(spark, name, data_dir, settings, write_operators_by_case):
    session = spark.newSession()
    case_id = f"{name} on {data_dir}"
    for key, value in (settings | {CASE_SETTING: case_id}).items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    assert_matches_sql(result_df, name, data_dir)
    assert unscalable_operators(result_df) | write_operators_by_case[case_id] == set()
    assert "ExistingRDD" not in physical_plan(result_df)


@pytest.fixture(scope="module")
def in_written_plans():
    """Record unscalable operators in the plans of intermediate Parquet writes, keyed by test case."""
    operators_by_case = defaultdict(set)
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        operators_by_case[writer._spark.conf.get(CASE_SETTING, None)].update(
            unscalable_operators(writer._df)
        )
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield operators_by_case


@pytest.fixture(scope="module")
def comparisons(request, spark, in_written_plans):
    """Run the selected cases concurrently, since single-threaded query planning dominates on small inputs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_matches_its_sql"
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, dir_fixture): pool.submit(
                compare_with_sql,
                spark,
                name,
                data_dir,
                SETTINGS[dir_fixture],
                in_written_plans,
            )
            for name, dir_fixture in (
                (case["name"], case["folder"]) for case in selected_cases
            )
            for data_dir in [request.getfixturevalue(dir_fixture)]
        }
        pool.shutdown(cancel_futures=True)


def test_daily_run_fails_on_empty_tables(spark, empty_dir):
    with pytest.raises(NoFilesError):
        QUERIES["daily_claims_run"](spark, empty_dir)


def test_cross_join_in_intermediate_write_is_detected(spark, in_written_plans):
    materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))
    assert in_written_plans[None]
