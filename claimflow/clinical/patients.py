"""Build the patient table from repeated exports of nested FHIR Patient resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import exact_date
from claimflow.operators.dedup import first_per_key
from claimflow.storage.tables import overwrite_with_quarantine


def get_latest_patients(resources: DataFrame) -> DataFrame:
    """Flatten each patient's latest export into one row, breaking same-day ties by ascending attribute values."""
    name = F.get("name", 0)
    address = F.get("address", 0)
    attributes = {
        "family_name": name.family,
        "given_name": F.get(name.given, 0),
        "gender": F.lower("gender"),
        "birth_date": exact_date("birthdate"),
        "city": address.city,
        "state": address.state,
        "country": address.country,
        "phone": F.get(
            F.filter("telecom", lambda contact: contact.system == "phone"), 0
        ).value,
    }
    exports = _filter_identified_patients(resources).select(
        "patient_id",
        *(value.alias(column) for column, value in attributes.items()),
        "run_date",
    )
    return first_per_key(exports, ["patient_id"], [F.desc("run_date"), *attributes])


def extract_patient_contacts(resources: DataFrame) -> DataFrame:
    """Return each patient's contact history, flagging the contacts in their latest export as current.

    The join key includes the date, which reduces skew when many people share one ID.
    """
    exports = _filter_identified_patients(resources)
    contacts = (
        exports.select(
            "patient_id", "run_date", F.explode_outer("telecom").alias("contact")
        )
        .groupBy("patient_id", "contact.system", "contact.value")
        .agg(
            F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen")
        )
    )
    latest = exports.groupBy("patient_id").agg(
        F.max("run_date").alias("last_seen"), F.lit(True).alias("is_current")
    )
    flagged = contacts.join(latest, ["patient_id", "last_seen"], "left").fillna(
        {"is_current": False}
    )
    return flagged.select(*contacts.columns, "is_current")


def load_patients(resources: DataFrame, path: str) -> DataFrame:
    """Overwrite the patient table, quarantine resources without an ID, and return the table."""
    return overwrite_with_quarantine(
        get_latest_patients(resources), resources.where(F.col("id").isNull()), path
    )


def _filter_identified_patients(resources: DataFrame) -> DataFrame:
    return resources.where(F.col("id").isNotNull()).withColumnRenamed(
        "id", "patient_id"
    )
