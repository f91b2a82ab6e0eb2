"""Audit device payloads against the declared body schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    schema_of_variant,
    size,
    substring,
    when,
)
from pyspark.sql.types import MapType, VariantType

from wattloom.functions import json_text
from wattloom.functions.units import coalesce_zero
from wattloom.operators.decode import ROUTE_BODIES, unwrap_envelopes, filter_valid
from wattloom.schemas import STRING
from wattloom.sources.tables import read_messages
from wattloom.workspace import cut_lineage

# Maps each count column to a regex over Spark's variant type names.
_TYPE_PATTERNS = {
    "n_null": "^VOID",
    "n_number": "^(BIGINT|DECIMAL|DOUBLE)",
    "n_text": "^STRING",
    "n_boolean": "^BOOLEAN",
    "n_nested": "^(OBJECT|ARRAY)",
}


def audit_fields(telemetry: DataFrame) -> DataFrame:
    """Count the JSON types of each top-level field in well-formed bodies, before any casting."""
    type_counts = cut_lineage(_count_field_types(telemetry))
    body_counts = type_counts.where(col("field").isNull()).select(
        "route", col("count").alias("bodies")
    )
    declared_fields = body_counts.select(
        "route", explode(_declared_field_names()).alias("field")
    )
    count_exprs = [
        coalesce_zero(F.sum(when(col("type").rlike(pattern), col("count")))).alias(name)
        for name, pattern in _TYPE_PATTERNS.items()
    ]
    return (
        type_counts.where(col("field").isNotNull())
        .unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("route", "field")
        .agg(*count_exprs)
        .join(broadcast(body_counts), "route")
        .select(
            "route",
            "field",
            array_contains(_declared_field_names(), col("field")).alias("declared"),
            (col("bodies") - sum(col(name) for name in _TYPE_PATTERNS)).alias(
                "n_absent"
            ),
            *_TYPE_PATTERNS,
        )
    )


def payload_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields default to zero, change type or are ignored as unknown."""
    return audit_fields(read_messages(spark, data_dir))


def _count_field_types(telemetry: DataFrame) -> DataFrame:
    """Count values by route, field and type. Each route's null-field row holds its body count."""
    parsed = json_text.parse_framed("body", MapType(STRING, VariantType()))
    members = map_entries(json_text.extract_single_object("parsed"))
    member = col("member")
    return (
        filter_valid(unwrap_envelopes(telemetry))
        .where(col("route").isin(*ROUTE_BODIES))
        .select("route", parsed.alias("parsed"))
        .select("route", members.alias("members"))
        .select(
            "route",
            explode(array_append(_deduplicate_members(col("members")), None)).alias(
                "member"
            ),
        )
        .groupBy(
            "route",
            member["key"].alias("field"),
            substring(schema_of_variant(member["value"]), 1, 7).alias("type"),
        )
        .count()
    )


def _deduplicate_members(members: Column) -> Column:
    """Keep only the last occurrence of each JSON key, matching the decoder."""
    keys = members["key"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), member["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, members).otherwise(
        F.filter(members, is_last_occurrence)
    )


def _declared_field_names() -> Column:
    return coalesce(
        *[
            when(col("route") == route, lit(body.fields.fieldNames()))
            for route, body in ROUTE_BODIES.items()
        ]
    )
