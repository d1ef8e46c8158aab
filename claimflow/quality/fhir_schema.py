"""Nested schema inference for FHIR bundle resources, without predefined types or fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.documents import (
    extract_elements,
    extract_fields,
    json_type,
    members_of,
    extract_string,
)
from claimflow.sources.bundles import extract_bundle_resources
from claimflow.storage.scratch import materialize

_LEVELS_PER_PASS = 7
_RESOURCE_COLUMNS = ("file_id", "resource_no", "resource_type", "run_date")


def infer_schema(files: DataFrame) -> DataFrame:
    """Return one row per resource type, field path and JSON type, with counts and first and last seen dates.

    Paths use dot notation, with `[]` for array elements, as in `item[].net.value`.
    `presence` is the fraction of resources of that type that contain such a value. Values are flattened one
    level at a time, to any depth, without a shuffle.
    """
    resource_type = extract_string(
        extract_fields(F.col("resource"), "resourceType").resourceType
    )
    nodes = extract_bundle_resources(files).withColumns(
        {
            "resource_type": resource_type,
            "path": F.lit(None).cast("string"),
            "json_type": F.lit("object"),
            "folded": F.col("resource"),
        }
    )
    flattened_dfs = []
    while not flattened_dfs or not nodes.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select(*_RESOURCE_COLUMNS, F.inline_outer(_with_children()))
        nodes = materialize(nodes)
        flattened_dfs.append(nodes.where(F.col("folded").isNull()))
        nodes = nodes.where(F.col("folded").isNotNull())

    field_stats = (
        reduce(DataFrame.unionByName, flattened_dfs)
        .groupBy("file_id", "run_date", "resource_type", "path", "json_type")
        .agg(
            F.count("*").alias("values"),
            F.size(F.collect_set("resource_no")).alias("resources"),
        )
        .groupBy("resource_type", "path", "json_type")
        .agg(
            F.sum("values").alias("value_count"),
            F.sum("resources").alias("resource_count"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
    )
    # The root row (null path) holds the total resource count for its type.
    presence = F.col("resource_count") / F.max("resource_count").over(
        Window.partitionBy("resource_type")
    )
    schema_df = field_stats.select(
        *field_stats.columns[:5], presence.alias("presence"), "first_seen", "last_seen"
    )
    return schema_df.where(F.col("path").isNotNull())


def _with_children() -> Column:
    """Return an array of the current node and, if `folded` holds an unexpanded object or array, its direct children."""
    path = F.col("path")
    node_type = F.col("json_type")
    nested_json = F.col("folded")

    def build_node(node_path: Column, value_type: Column, content: Column) -> Column:
        return F.struct(
            node_path.alias("path"),
            value_type.alias("json_type"),
            content.alias("folded"),
        )

    def build_child(child_path: Column, text: Column) -> Column:
        return build_node(
            child_path,
            json_type(text),
            F.when(text.startswith("{") | text.startswith("["), text),
        )

    current_node = F.array(build_node(path, node_type, F.lit(None).cast("string")))
    members = F.transform(
        members_of(nested_json),
        lambda field: build_child(F.concat_ws(".", path, field["name"]), field.value),
    )
    elements = F.transform(
        extract_elements(nested_json),
        lambda element: build_child(F.concat(path, F.lit("[]")), element),
    )
    children = F.when(node_type == "object", members).otherwise(elements)
    return F.when(nested_json.isNull(), current_node).otherwise(
        F.concat(current_node, children)
    )
