"""Builders for small test inputs. All devices, addresses and serial numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.operators.skew import LARGE_KEY_ROWS_SETTING
from wattloom.schemas import TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)
KITCHEN_TOPIC = "zigbee2mqtt/temp_kitchen.json"
METER_TOPIC = "zigbee2mqtt/linky"


def create_slicing_session(spark: SparkSession) -> SparkSession:
    """Create a session that slices even small keys and has a fractional-hour UTC offset."""
    session = spark.newSession()
    session.conf.set(LARGE_KEY_ROWS_SETTING, "2")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def epoch_ms(ts: datetime) -> int:
    return round(ts.timestamp() * 1000)


def envelope(payload: Any) -> str:
    return json.dumps({"schema": None, "payload": payload})


def make_message(seq: int, ts: datetime, topic: str, body: dict | str | None) -> dict:
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {
        "seq": seq,
        "ts": ts,
        "msg_key": envelope(topic),
        "msg_value": envelope(payload),
    }


def make_feed_message(
    seq: int, ts: datetime, key: str | None, body: dict | str | None
) -> dict:
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {"seq": seq, "ts_ms": epoch_ms(ts), "msg_key": key, "msg_value": payload}


def make_reading(
    seq: int,
    ts: datetime,
    kwh: float | None = 1.0,
    va: float | None = 100.0,
    meter: str | None = "001",
    **fields: Any,
) -> dict:
    return {
        "seq": seq,
        "ts": ts,
        "meter_serial_number": meter,
        "current_summ_delivered": kwh,
        "apparent_power": va,
        **fields,
    }


def meter_message(row: dict) -> dict:
    """Convert a row from `make_reading` into a raw telemetry message."""
    body = {name: value for name, value in row.items() if name not in ("seq", "ts")}
    return make_message(row["seq"], row["ts"], METER_TOPIC, body)


def logged(
    ts: datetime, temperature: float = 20.0, room: str = "kitchen", **fields: Any
) -> dict:
    defaults = {"battery": 90, "humidity": 50.0, "link_quality": 100, "voltage": 3000}
    return {
        "observed_at": ts,
        "room": room,
        "temperature": temperature,
        **defaults,
        **fields,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns, with timezone-aware timestamps."""
    selected = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in selected.orderBy(*selected.columns).toArrow().to_pylist()
    ]


# A series covering every boundary case of a ten-minute window, and its expected output.
WINDOW_BOUNDARY_READINGS = [
    make_reading(0, at(0), 100.000, 400.0),
    make_reading(1, at(4), 100.020, 600.0),
    make_reading(2, at(10, milliseconds=-1), 100.050, 800.0),
    make_reading(3, at(2), 100.010, 200.0),
    make_reading(4, at(10), 100.060, 1000.0),
    make_reading(5, at(5), 999.000, 9000.0),
    make_reading(6, at(31), 100.200, 300.0),
    make_reading(7, at(32), None, 500.0),
    make_reading(8, at(40), 100.300, 700.0),
]
WINDOW_BOUNDARY_RESULTS = [
    (at(10, milliseconds=-1), 100050, 50, 500.0),
    (at(10), 100060, 0, 1000.0),
    (at(32), 100200, 100200, 400.0),
]
