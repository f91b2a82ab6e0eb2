"""Output sinks: folders, keyed tables, relational tables and Kafka topics."""

from __future__ import annotations

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class Sink(Protocol):
    def append(self, rows: DataFrame, load: str) -> None:
        """Append rows. `load` is an idempotency key that lets the sink detect a repeated write."""


class Table(Sink, Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Return all appended rows."""


def resolve_load_name(name: str | None = None) -> str:
    """Return `name`, which makes reruns idempotent, or generate a unique one for a plain append."""
    return name or uuid.uuid4().hex
