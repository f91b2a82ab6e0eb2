"""Service settings and TOML configuration loading."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from wattloom.functions.topics import DEFAULT_ROUTING, Routing
from wattloom.operators.power_windows import DEFAULT_WINDOW_MINUTES
from wattloom.sinks import Sink
from wattloom.sinks.folder import FolderSink
from wattloom.sinks.jdbc import JdbcSink
from wattloom.sinks.kafka import KafkaSink
from wattloom.sources.streams import FolderSource, KafkaSource, Source

_FEEDS = ("temperature_feed", "meter_feed", "power_feed")
_TABLES = ("temperatures", "power", "quarantine")


@dataclass(frozen=True)
class Feed:
    """An intermediate stream that one stage writes and the next reads."""

    sink: Sink
    source: Source

    @classmethod
    def in_folder(cls, path: str) -> Feed:
        return cls(FolderSink(path), FolderSource(path))

    @classmethod
    def on_kafka(
        cls, servers: str, topic: str, options: Mapping[str, str] | None = None
    ) -> Feed:
        options = options or {}
        return cls(
            KafkaSink(servers, topic, options), KafkaSource(servers, topic, options)
        )


@dataclass(frozen=True)
class ServiceSettings:
    source: Source
    checkpoint_dir: str
    temperature_feed: Feed
    meter_feed: Feed
    power_feed: Feed
    temperatures: Sink
    power: Sink
    quarantine: Sink
    window_minutes: int = DEFAULT_WINDOW_MINUTES
    routing: Routing = DEFAULT_ROUTING
    series_per_meter: bool = False
    """Key meter readings by serial number, and write it to the power table as `series_key`."""
    drop_unchanged: bool = False
    """Drop readings whose counter value is unchanged."""
    stop_on_invalid: bool = False
    """Publish messages preceding an invalid raw message, then fail. Disable to resume past it."""

    @classmethod
    def in_folder(
        cls, source: Source, folder: str, **overrides: Any
    ) -> ServiceSettings:
        """Configure checkpoints, feeds and tables under one shared folder, then apply `overrides`."""
        settings = cls(
            source,
            f"{folder}/checkpoints",
            **{name: Feed.in_folder(f"{folder}/{name}") for name in _FEEDS},
            **{name: FolderSink(f"{folder}/{name}") for name in _TABLES},
        )
        return replace(settings, **overrides)

    @classmethod
    def from_toml(cls, path: str) -> ServiceSettings:
        """Load settings from a TOML file, expanding `${NAME}` environment variables in values."""
        config = _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        builders = {
            "source": lambda **entry: (
                KafkaSource if "topic" in entry else FolderSource
            )(**entry),
            "routing": Routing,
            **dict.fromkeys(_FEEDS, _feed),
            **dict.fromkeys(_TABLES, _table),
        }
        components = {
            name: builders[name](**config[name]) for name in builders.keys() & config
        }
        return cls.in_folder(**(config | components))


def _feed(**entry: Any) -> Feed:
    return Feed.on_kafka(**entry) if "topic" in entry else Feed.in_folder(**entry)


def _table(**entry: Any) -> Sink:
    return JdbcSink(**entry) if "url" in entry else FolderSink(**entry)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    return value
