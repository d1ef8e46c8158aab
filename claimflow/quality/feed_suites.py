"""Quality rules for the FHIR, HL7 and lab feeds. Results store the feed name in the `layer` column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.clinical.encounters import (
    ADMISSION,
    DISCHARGE,
    UPDATE,
    parse_message_events,
)
from claimflow.clinical.labs import parse_lab_results
from claimflow.functions import hl7
from claimflow.functions.parsing import exact_date
from claimflow.quality import rules
from claimflow.sources.bundles import bundle_claims, is_bundle


def check_patients(resources: DataFrame) -> DataFrame:
    """Validate every exported Patient resource in its raw form."""
    birth_date = exact_date("birthdate")
    suite = [
        rules.not_null("id_not_null", "id"),
        rules.expect("is_patient", F.col("resourcetype") == "Patient"),
        rules.expect("has_family_name", F.get("name", 0).family != ""),
        rules.in_set("gender_in_set", "gender", ["male", "female"]),
        rules.expect("birth_date_format", birth_date.isNotNull()),
        rules.expect(
            "born_before_export",
            birth_date <= F.col("run_date"),
            birth_date.isNotNull(),
        ),
    ]
    return rules.evaluate(resources, suite, "fhir_patients")


def check_bundles(files: DataFrame) -> DataFrame:
    """Check that each bundle file is parseable, and validate the claims in those that are."""
    suite = [
        rules.not_null("claim_id_not_null", "claim_id"),
        rules.not_null("patient_resolved", "patient_id"),
        rules.not_null("service_date_readable", "service_date"),
        rules.expect("billed_positive", F.col("billed_amount") > 0),
        rules.expect("has_items", F.col("item_count") > 0),
    ]
    file_results = rules.evaluate(
        files, [rules.expect("readable", is_bundle(F.col("body")))], "fhir_bundles"
    )
    return file_results.unionByName(
        rules.evaluate(bundle_claims(files), suite, "fhir_bundles")
    )


def check_messages(files: DataFrame) -> DataFrame:
    """Check that each HL7 file is parseable, and validate the parsed messages, including redeliveries."""
    suite = [
        rules.not_null("has_patient_id", "patient_id"),
        rules.expect("has_visit_segment", F.col("pv1") != ""),
        rules.in_set("event_type_in_set", "event_type", [ADMISSION, DISCHARGE, UPDATE]),
        rules.not_null("event_time_readable", "event_time"),
    ]
    file_results = rules.evaluate(
        files,
        [rules.expect("readable", hl7.starts_with_header("body"))],
        "hl7_messages",
    )
    return file_results.unionByName(
        rules.evaluate(parse_message_events(files), suite, "hl7_messages")
    )


def check_lab_results(files: DataFrame) -> DataFrame:
    """Validate lab results after corrections are applied."""
    low, high = F.col("ref_low"), F.col("ref_high")
    suite = [
        rules.not_null("has_patient_id", "patient_id"),
        rules.not_null("value_readable", "result_value"),
        rules.not_null("collected_at_readable", "collected_at"),
        rules.expect("range_in_order", low <= high, low.isNotNull() & high.isNotNull()),
    ]
    return rules.evaluate(parse_lab_results(files), suite, "lab_files")


def check_feeds(
    resources: DataFrame, bundles: DataFrame, messages: DataFrame, lab_files: DataFrame
) -> DataFrame:
    """Return the rule results of all four feeds, in the schema expected by `publish_report` and `layer_scores`."""
    results = (
        check_patients(resources),
        check_bundles(bundles),
        check_messages(messages),
        check_lab_results(lab_files),
    )
    return reduce(DataFrame.unionByName, results)
