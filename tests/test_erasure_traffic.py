"""Tests that erasing a patient from large tables does not shuffle other patients' rows."""

from unittest.mock import patch

from claimflow.erasure import layers
from claimflow.schemas import ERASURE_REQUESTS
from claimflow.silver.load import load_silver
from claimflow.storage.tables import read_table, write_table
from tests.builders import RUN_DATE, frame
from tests.compare import collect_columns, collect_rows
from tests.traffic import (
    LARGE_UNSKEWED_SETTINGS,
    PADDING_LENGTH,
    traffic,
    make_wide_claims,
)


def test_retained_rows_are_not_shuffled(spark, configure, tmp_path):
    bronze_path, silver_path, gold_path = (
        str(tmp_path / name) for name in ("bronze", "silver", "gold")
    )
    claims_df = make_wide_claims(spark, range(2000))
    write_table(claims_df, bronze_path, ["ingest_date"])
    load_silver(claims_df, silver_path)
    configure(LARGE_UNSKEWED_SETTINGS)
    with patch.object(layers, "refresh_gold"), traffic(spark) as metrics:
        layers.erase_patients(
            frame(spark, ERASURE_REQUESTS, [(1, "p7", RUN_DATE)]),
            bronze_path,
            silver_path,
            gold_path,
        )
    assert 0 < metrics["shuffled"] < 2000 * PADDING_LENGTH / 2
    assert collect_rows(read_table(spark, bronze_path)) == collect_rows(
        claims_df.where("id != 'C7'")
    )
    assert collect_columns(
        read_table(spark, silver_path), "claim_id"
    ) == collect_columns(claims_df.where("id != 'C7'"), "id")
