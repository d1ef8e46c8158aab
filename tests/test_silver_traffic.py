"""Test that loading and merging a large silver table does not shuffle claims with only one version."""

from claimflow.silver.claims import silver_claims
from claimflow.silver.load import MergeMode, load_silver
from claimflow.storage.tables import read_table
from tests.compare import collect_rows
from tests.traffic import (
    LARGE_UNSKEWED_SETTINGS,
    PADDING_LENGTH,
    traffic,
    make_wide_claims,
)


def test_only_claims_with_multiple_versions_are_shuffled(spark, configure, path):
    initial_df = make_wide_claims(spark, [*range(2000), 1, 2]).union(
        make_wide_claims(spark, [3, 5000], status="LOST")
    )
    incremental_df = make_wide_claims(
        spark, range(1990, 4000), billed_amount="200", service_date="2025-01-15"
    )
    expected = collect_rows(silver_claims(initial_df.union(incremental_df)))
    configure(LARGE_UNSKEWED_SETTINGS)
    for batch_df in (initial_df, incremental_df):
        with traffic(spark) as metrics:
            load_silver(batch_df, path, MergeMode.LATEST)
        assert 0 < metrics["shuffled"] < 2000 * PADDING_LENGTH / 2
    assert collect_rows(read_table(spark, path)) == expected
