"""Tests for the provider network and patient identity resolution."""

import pytest

from claimflow.clinical.patients import get_latest_patients
from claimflow.network import queries
from claimflow.network.identity import resolve_identities
from tests.builders import patient, make_patient_resources
from tests.compare import collect_rows


def test_links_patient_ids_transitively_by_name_and_phone(spark):
    patients_df = make_patient_resources(
        spark,
        patient("P3", "Example", "111"),
        patient("P2", " EXAMPLE ", "(2) 22"),
        patient("P1", "Sample", "2-2-2"),
        patient("P4", "Example", "111", birthdate="1990-01-01"),
        patient("P5", " ", "none"),
        patient("P6", "", "unknown"),
    )
    linked = [(patient_id, "P1", 3) for patient_id in ("P1", "P2", "P3")]
    unlinked = [(patient_id, patient_id, 1) for patient_id in ("P4", "P5", "P6")]
    assert (
        collect_rows(resolve_identities(get_latest_patients(patients_df)))
        == linked + unlinked
    )
