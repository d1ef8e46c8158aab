"""Identity resolution: link patient ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import normalize_name
from claimflow.operators.components import connected_components
from claimflow.operators.groups import with_group_minimum
from claimflow.storage.scratch import materialize


def resolve_identities(patients: DataFrame) -> DataFrame:
    """Map each patient id to a `person_id`, the smallest id in its connected component.

    Two ids are linked if they match on birth date and on either name or phone. Ids sharing a match key are
    linked to the smallest id in the group rather than pairwise, so a placeholder phone number used by half
    the registry creates only one edge per id.
    """

    def build_match_key(kind: str, first: Column, second: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), first.alias("first"), second.alias("second")
        )

    normalized = materialize(
        patients.select(
            "patient_id",
            "birth_date",
            normalize_name("family_name").alias("family"),
            normalize_name("given_name").alias("given"),
            F.regexp_replace("phone", "[^0-9]", "").alias("digits"),
        )
    )
    name_key = build_match_key("name", F.col("family"), F.col("given"))
    phone_key = build_match_key("phone", F.col("digits"), F.lit("-"))
    match_keys = normalized.select(
        "patient_id", "birth_date", F.inline(F.array(name_key, phone_key))
    ).where(
        F.col("birth_date").isNotNull()
        & (F.col("first") != "")
        & (F.col("second") != "")
    )
    edges = (
        with_group_minimum(
            match_keys,
            ["birth_date", "kind", "first", "second"],
            F.col("patient_id"),
            "src",
        )
        .select("src", F.col("patient_id").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )
    return normalized.join(
        connected_components(edges), F.col("patient_id") == F.col("node"), "left"
    ).select(
        "patient_id",
        F.coalesce("component", "patient_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("id_count"),
    )
