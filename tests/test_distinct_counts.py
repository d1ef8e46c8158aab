"""Tests for distinct counts in persisted gold tables, covering small and large groups."""

import pytest
from pyspark.sql import functions as F

from claimflow.gold.publish import DIAGNOSIS_TRENDS, PROVIDER_SCORECARD
from claimflow.silver.claims import silver_claims
from claimflow.storage.scratch import materialize
from tests.compare import collect_rows
from tests.traffic import LARGE_UNSKEWED_SETTINGS, traffic, make_wide_claims


@pytest.mark.parametrize(
    "table", [DIAGNOSIS_TRENDS, PROVIDER_SCORECARD], ids=lambda table: table.name
)
def test_small_groups_shuffle_sets_instead_of_one_row_per_patient(
    spark, configure, table
):
    claim_number = F.substring("claim_id", 2, 9).cast("int")
    group_key = F.when(claim_number < 700, "heavy").when(
        claim_number % 20 > 0, (claim_number % 20).cast("string")
    )
    patient_id = F.when(claim_number % 7 > 0, F.col("patient_id"))
    overrides = {
        "diagnosis_code": group_key,
        "provider_npi": group_key,
        "patient_id": patient_id,
    }
    silver = materialize(
        silver_claims(make_wide_claims(spark, range(4000))).withColumns(overrides)
    )
    expected = collect_rows(table.build(silver))
    configure(LARGE_UNSKEWED_SETTINGS)
    with traffic(spark) as metrics:
        assert collect_rows(table.build(silver)) == expected
    assert 0 < metrics["rows"] < 1500
