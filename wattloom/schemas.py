"""Explicit schemas for the message bodies and input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def lowercase_field_names(schema: StructType) -> StructType:
    """Lowercase a struct's field names to match how nested structs are stored."""
    return make_struct(**{field.name.lower(): field.dataType for field in schema})


@dataclass(frozen=True)
class BodySchema:
    """The schema of a message body and the name of the column it is decoded into."""

    column: str
    fields: StructType


# Field names and types of the JSON bodies, spelled as the devices send them.
def _build_device_schema(
    numeric_type: DataType, **extra_fields: DataType
) -> StructType:
    return make_struct(
        applicationVersion=numeric_type,
        dateCode=STRING,
        friendlyName=STRING,
        hardwareVersion=numeric_type,
        ieeeAddr=STRING,
        manufacturerID=numeric_type,
        manufacturerName=STRING,
        model=STRING,
        networkAddress=numeric_type,
        powerSource=STRING,
        stackVersion=numeric_type,
        type=STRING,
        zclVersion=numeric_type,
        **extra_fields,
    )


THERMOMETER_DEVICE = _build_device_schema(INT)
METER_DEVICE = _build_device_schema(DOUBLE, softwareBuildID=STRING)
FIRMWARE = make_struct(latest_version=DOUBLE, installed_version=DOUBLE, state=STRING)

TEMPERATURE_BODY = BodySchema(
    "temperature_body",
    make_struct(
        battery=INT,
        humidity=DOUBLE,
        temperature=DOUBLE,
        linkquality=INT,
        voltage=INT,
        last_seen=TIMESTAMP,
        device=THERMOMETER_DEVICE,
    ),
)
METER_BODY = BodySchema(
    "meter_body",
    make_struct(
        meter_serial_number=STRING,
        current_summ_delivered=DOUBLE,
        apparent_power=DOUBLE,
        rms_current=INT,
        rms_current_max=DOUBLE,
        available_power=DOUBLE,
        warn_d_p_s=DOUBLE,
        current_tarif=STRING,
        active_register_tier_delivered=STRING,
        MOTDETAT=STRING,
        mot_d_etat=STRING,
        linkquality=DOUBLE,
        last_seen=STRING,
        update_available=STRING,
        update=FIRMWARE,
        device=METER_DEVICE,
    ),
)
POWER_BODY = BodySchema(
    "power_body",
    make_struct(
        currentSummDeliveredWh=BIGINT, powerConsumedWh=BIGINT, apparentPower=DOUBLE
    ),
)

METER = "meter_serial_number"

# `seq` is the arrival order; `ts` and `ts_ms` are the event time.
TELEMETRY = make_struct(seq=BIGINT, ts=TIMESTAMP, msg_key=STRING, msg_value=STRING)
FEED = make_struct(seq=BIGINT, ts_ms=BIGINT, msg_key=STRING, msg_value=STRING)

# The meter body's fields in the same order, renamed to their table column names.
STORED_METER_FIELDS = make_struct(
    **{
        field.name.lower(): field.dataType
        for field in METER_BODY.fields
        if not isinstance(field.dataType, StructType)
    },
    update_info=FIRMWARE,
    device=lowercase_field_names(METER_DEVICE),
)

TABLES = {
    "telemetry": TELEMETRY,
    "meter_feed": FEED,
    "temperature_feed": FEED,
    "power_feed": FEED,
    "meter_readings": StructType(
        [*make_struct(seq=BIGINT, ts=TIMESTAMP), *STORED_METER_FIELDS]
    ),
    "temperature_log": make_struct(
        observed_at=TIMESTAMP,
        room=STRING,
        battery=INT,
        humidity=DOUBLE,
        temperature=DOUBLE,
        link_quality=INT,
        voltage=INT,
    ),
    "power_log": make_struct(
        observed_at=TIMESTAMP,
        series_key=STRING,
        current_summ_delivered=BIGINT,
        power_consumed=BIGINT,
        apparent_power=DOUBLE,
    ),
    "rooms": make_struct(
        room=STRING, meter_serial_number=STRING, outdoor=BooleanType()
    ),
    "tariff_prices": make_struct(
        price_id=BIGINT,
        tariff=STRING,
        valid_from=TIMESTAMP,
        price_per_kwh=DecimalType(8, 4),
    ),
}
