"""Unwrap, route, validate and parse messages. Works in batch and streaming, without a shuffle.

No message is dropped here. An invalid one gets the first `reason` that applies:

- `bad_key`: the key is not a JSON object with a string payload, so there is no topic.
- `bad_envelope`: the value is not a JSON object.
- `no_room`: a thermometer's topic does not include a room.
- `bad_body`: the body is missing or not exactly one JSON object.
- `bad_field`: a declared field, nested or not, does not match its type.
- `no_key`: a feed message has no key although its consumer requires one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from wattloom.functions import fields, json_text
from wattloom.functions.barrier import optimizer_barrier
from wattloom.functions.topics import (
    DEFAULT_ROUTING,
    METER_ROUTE,
    TEMPERATURE_ROUTE,
    Routing,
)
from wattloom.schemas import METER_BODY, STRING, TEMPERATURE_BODY, BodySchema

ROUTE_BODIES = {TEMPERATURE_ROUTE: TEMPERATURE_BODY, METER_ROUTE: METER_BODY}


def with_topic(messages: DataFrame) -> DataFrame:
    """Add `topic`, the payload of the key envelope. The value is not read."""
    parsed = messages.withColumn("_key", json_text.parse_envelope("msg_key"))
    topic = json_text.extract_envelope_payload("_key").alias("topic")
    return parsed.select(*messages.columns, optimizer_barrier(topic))


def unwrap_envelopes(
    telemetry: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Add `topic`, `route`, `feed_key`, the raw JSON `body`, and any envelope or topic `reason`."""
    parsed = telemetry.withColumns(
        {
            "_key": json_text.parse_envelope("msg_key"),
            "_value": json_text.parse_envelope("msg_value"),
        }
    )
    envelope_cols = optimizer_barrier(
        json_text.extract_envelope_payload("_key").alias("topic"),
        json_text.extract_envelope_payload("_value").alias("body"),
        json_text.extract_single_object("_value").isNull().alias("_no_envelope"),
    )
    topic = col("topic")
    reason = (
        when(topic.isNull(), "bad_key")
        .when(col("_no_envelope"), "bad_envelope")
        .when((col("route") == TEMPERATURE_ROUTE) & col("feed_key").isNull(), "no_room")
    )
    return (
        parsed.select(*telemetry.columns, envelope_cols)
        .withColumns(
            {"route": routing.route(topic), "feed_key": routing.feed_key(topic)}
        )
        .select(
            *telemetry.columns,
            "topic",
            "route",
            "feed_key",
            "body",
            reason.alias("reason"),
        )
    )


def decode_telemetry(
    telemetry: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Add `topic`, `route`, `feed_key`, `reason` and the typed body of each route."""
    return decode_unwrapped(unwrap_envelopes(telemetry, routing))


def decode_unwrapped(messages: DataFrame) -> DataFrame:
    """Replace the raw `body` from `unwrap_envelopes` with the typed body of each route."""
    body_schemas = [
        (body, f"route = '{route}'") for route, body in ROUTE_BODIES.items()
    ]
    return _decode_bodies(messages, "body", body_schemas).drop("body")


def decode_route(
    telemetry: DataFrame, route: str, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return the decoded messages of one route, together with all invalid messages."""
    decoded = decode_telemetry(telemetry, routing)
    return decoded.where((col("route") == route) | col("reason").isNotNull())


def decode_feed(feed: DataFrame, body: BodySchema, needs_key: bool = True) -> DataFrame:
    """Decode feed messages, which have no envelope or topic, into the `decode_telemetry` format."""
    messages = feed.withColumns(
        {
            "ts": timestamp_millis("ts_ms"),
            "topic": lit(None).cast(STRING),
            "feed_key": col("msg_key"),
            "reason": lit(None).cast(STRING),
        }
    )
    decoded = _decode_bodies(messages, "msg_value", [(body, "true")])
    if not needs_key:
        return decoded
    no_key_reason = when(col("msg_key").isNull(), "no_key")
    return decoded.withColumn("reason", coalesce("reason", no_key_reason))


def filter_valid(decoded: DataFrame) -> DataFrame:
    return decoded.where(col("reason").isNull())


@dataclass(frozen=True)
class StopPoint:
    """The message count and the first invalid message, whose fields are None if all are valid."""

    messages: int
    seq: int | None
    ts_ms: int | None
    reason: str | None

    def before(self, decoded: DataFrame) -> DataFrame:
        return decoded if self.seq is None else decoded.where(col("seq") < self.seq)


def find_stop_point(decoded: DataFrame) -> StopPoint:
    """Find where a job must stop under the strict policy. Runs one aggregation."""
    details = struct("seq", unix_millis("ts"), "reason")
    first_invalid = F.min(when(col("reason").isNotNull(), details))
    summary_df = decoded.agg(count("*").alias("messages"), first_invalid.alias("stop"))
    return StopPoint(*summary_df.select("messages", "stop.*").first())


def _decode_bodies(
    messages: DataFrame, json_col: str, body_schemas: Sequence[tuple[BodySchema, str]]
) -> DataFrame:
    """Parse `json_col` with each body schema where its SQL condition holds, and update `reason`."""
    parse_exprs = {}
    extract_exprs = {}
    cast_exprs = {}
    reason = when(col("reason").isNotNull(), col("reason"))
    for body, condition in body_schemas:
        schema = body.fields
        parsed_col = f"_{body.column}_parsed"
        raw_col = f"_{body.column}_texts"
        input_sql = f"IF({condition}, {json_col}, NULL)"
        parse_exprs[parsed_col] = json_text.parse_framed(
            input_sql, fields.to_string_schema(schema)
        )
        extract_exprs[raw_col] = fields.extract_raw_fields(parsed_col, json_col, schema)
        cast_exprs[body.column] = fields.cast_to_schema(raw_col, schema)
        has_type_mismatch = (
            json_text.has_struct_mismatch(parsed_col)
            | fields.has_cast_failure(raw_col, body.column, schema)
            | fields.has_nested_string_field(raw_col, json_col, schema)
        )
        error = when(col(raw_col).isNull(), "bad_body").when(
            has_type_mismatch, "bad_field"
        )
        reason = reason.when(expr(condition), error)

    typed_df = (
        messages.withColumns(parse_exprs)
        .withColumns(extract_exprs)
        .withColumns(cast_exprs)
    )
    passthrough_cols = [name for name in messages.columns if name != "reason"]
    return typed_df.withColumn("reason", reason).select(
        *passthrough_cols, optimizer_barrier("reason", *cast_exprs)
    )
