"""Tests for reading the bronze rows of files pending merge."""

import datetime as dt

from claimflow.bronze.landing import CLAIM_FEED, land_files, landed_rows
from tests.builders import RUN_DATE, make_claim, make_claim_file, make_files
from tests.traffic import (
    LARGE_UNSKEWED_SETTINGS,
    PADDING_LENGTH,
    random_padding,
    traffic,
)


def test_shuffles_only_date_partitions_containing_unrequested_files(
    spark, configure, path
):
    next_day = RUN_DATE + dt.timedelta(days=1)
    large_file = make_claim_file(
        *(make_claim(f"C{i}", insurance_plan=random_padding(i)) for i in range(500))
    )
    files_df = make_files(
        spark, make_claim_file(make_claim("A")), make_claim_file(make_claim("B"))
    )
    files_df = files_df.union(
        make_files(spark, large_file, first_id=3, run_date=next_day)
    )
    land_files(files_df, CLAIM_FEED, path)
    configure(LARGE_UNSKEWED_SETTINGS)
    with traffic(spark) as metrics:
        rows = landed_rows(
            files_df.where("file_id > 1"), path, [RUN_DATE, next_day]
        ).collect()
    assert sorted(row.id for row in rows) == sorted(
        ["B", *(f"C{i}" for i in range(500))]
    )
    assert 0 < metrics["shuffled"] < 500 * PADDING_LENGTH / 4
