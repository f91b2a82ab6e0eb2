"""Tests for the streaming service and CLI. Messages, hosts and credentials are synthetic."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    KITCHEN_TOPIC,
    METER_TOPIC,
    WINDOW_BOUNDARY_RESULTS,
    WINDOW_BOUNDARY_READINGS,
    at,
    make_dataframe,
    make_message,
    meter_message,
    make_reading,
    collect_sorted_rows,
)
from wattloom import cli, jobs
from wattloom.paths import SharedPath
from wattloom.sinks.folder import FolderSink
from wattloom.sources.streams import FolderSource, KafkaSource
from wattloom.streaming.runner import MicroBatch
from wattloom.streaming.service import Service
from wattloom.streaming.settings import Feed, ServiceSettings

REPO_ROOT = Path(__file__).parent.parent


def make_service_settings(spark, base_dir, messages, **overrides):
    FolderSink(f"{base_dir}/inbox").append(
        make_dataframe(spark, "telemetry", messages), "first"
    )
    return ServiceSettings.in_folder(
        FolderSource(f"{base_dir}/inbox"), str(base_dir), **overrides
    )


def test_all_stages_process_new_data_on_processing_time_trigger(spark, tmp_path):
    messages = list(map(meter_message, WINDOW_BOUNDARY_READINGS))
    settings = make_service_settings(spark, tmp_path, messages[:4])
    queries = Service(spark, settings, every="100 milliseconds").start()
    try:
        queries[0].processAllAvailable()
        FolderSink(settings.source.path).append(
            make_dataframe(spark, "telemetry", messages[4:]), "second"
        )
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert (
        collect_sorted_rows(settings.power.read(spark).drop("seq"))
        == WINDOW_BOUNDARY_RESULTS
    )
    key, value = collect_sorted_rows(
        settings.power_feed.sink.read(spark), "msg_key", "msg_value"
    )[0]
    assert (key, json.loads(value)) == (
        "linky",
        {
            "currentSummDeliveredWh": 100050,
            "powerConsumedWh": 50,
            "apparentPower": 500.0,
        },
    )


def test_folder_feeds_use_single_write_without_cache_or_sort(
    spark, tmp_path, monkeypatch
):
    messages = [
        *map(meter_message, WINDOW_BOUNDARY_READINGS),
        make_message(9, at(), KITCHEN_TOPIC, {}),
    ]
    settings = make_service_settings(spark, tmp_path, messages)
    monkeypatch.delattr(MicroBatch, "cache")
    query = Service(spark, settings)._route()
    query.awaitTermination()
    assert query.lastProgress.numInputRows == len(messages)
    assert query.lastProgress.observedMetrics["decoded"].messages == len(messages)

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = status_store.executionsList().takeRight(5)
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    write_plans = [
        p
        for p in plans
        if f"Arguments: file:{tmp_path}/temperature_feed/_incoming" in p
    ]
    assert len(write_plans) == 1
    assert ") Sort" not in write_plans[0]


@pytest.mark.parametrize("meter_feed", ["meter_feed", "elsewhere/meter_feed"])
def test_edge_case_messages_are_routed_exactly_once_after_crash_between_feed_writes(
    spark, tmp_path, monkeypatch, meter_feed
):
    messages = [
        *[make_message(1, at(1), KITCHEN_TOPIC, {"temperature": 19.5})] * 2,
        make_message(2, at(2), METER_TOPIC, {}),
        make_message(3, at(3), METER_TOPIC, {"apparent_power": "high"}),
        make_message(4, at(4), "zigbee2mqtt/lamp", {}),
        make_message(5, at(5), KITCHEN_TOPIC, {}) | {"msg_key": None},
        make_message(6, at(6), KITCHEN_TOPIC, {}) | {"msg_value": None},
    ]
    feed = Feed.in_folder(f"{tmp_path}/{meter_feed}")
    settings = make_service_settings(
        spark, tmp_path, messages, meter_feed=feed, series_per_meter=True
    )
    original_rename = SharedPath.rename

    def fail_meter_feed_rename(path, target):
        if str(target).startswith(feed.sink.path):
            raise OSError("lost")
        original_rename(path, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(SharedPath, "rename", fail_meter_feed_rename)
        Service(spark, settings)._route().awaitTermination()
    Service(spark, settings)._route().awaitTermination()

    temperature_df = settings.temperature_feed.sink.read(spark)
    meter_df = feed.sink.read(spark)
    assert (
        temperature_df.columns
        == meter_df.columns
        == ["seq", "ts_ms", "msg_key", "msg_value"]
    )
    assert collect_sorted_rows(temperature_df, "seq", "msg_key") == [(1, "kitchen")] * 2
    assert collect_sorted_rows(meter_df, "seq", "msg_key") == [(2, None)]
    assert collect_sorted_rows(
        settings.quarantine.read(spark), "seq", "reason", "msg_value"
    ) == [
        (3, "bad_field", messages[3]["msg_value"]),
        (5, "bad_key", messages[5]["msg_value"]),
        (6, "bad_envelope", None),
    ]


def test_service_fails_on_invalid_message_until_stop_on_invalid_is_disabled(
    spark, tmp_path
):
    bodies = [{}, {}, {"battery": "full"}, {}]
    messages = [
        make_message(seq, at(seq), KITCHEN_TOPIC, body)
        for seq, body in enumerate(bodies)
    ]
    settings = make_service_settings(spark, tmp_path, messages, stop_on_invalid=True)
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="Message 2 is invalid: bad_field"
        ):
            Service(spark, settings).run()
        assert collect_sorted_rows(settings.temperatures.read(spark), "seq") == [
            (0,),
            (1,),
        ]

    Service(spark, make_service_settings(spark, tmp_path, messages)).run()
    assert collect_sorted_rows(settings.temperatures.read(spark), "seq") == [
        (0,),
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(settings.quarantine.read(spark), "seq") == [(2,)]


def test_stage_failure_stops_running_service(spark, tmp_path):
    settings = make_service_settings(
        spark,
        tmp_path,
        [make_message(1, at(), KITCHEN_TOPIC, "")],
        stop_on_invalid=True,
    )
    with pytest.raises(StreamingQueryException, match="Message 1 is invalid: bad_body"):
        Service(spark, settings, every="1 hour").run()
    assert spark.streams.active == []


def test_series_per_meter_with_unchanged_counter_filter(spark, tmp_path):
    readings = [
        make_reading(1, at(0), 1.0, 100.0, "a"),
        make_reading(2, at(1), 50.0, 1.0, "b"),
        make_reading(3, at(2), 1.0, 900.0, "a"),
        make_reading(4, at(3), 2.0, 300.0, "a"),
        make_reading(5, at(5), 3.0, 100.0, "a"),
        make_reading(6, at(6), 50.0, 1.0, "b"),
        make_reading(7, at(4), 9.0, 100.0, "a"),
    ]
    options = {"series_per_meter": True, "drop_unchanged": True, "window_minutes": 5}
    settings = make_service_settings(
        spark, tmp_path, map(meter_message, readings), **options
    )
    counts = Counter()
    Service(
        spark, settings, monitor=lambda batch, batch_counts: counts.update(batch_counts)
    ).run()
    assert collect_sorted_rows(settings.power.read(spark)) == [
        (4, at(3), 2000, 1000, 200.0, "a")
    ]
    assert counts == Counter(
        filtered=2, late=1, emitted=2, waiting=2, emitted_windows=1
    )


def test_kafka_partitions_merge_by_timestamp_preserving_offset_order(
    spark, tmp_path, monkeypatch
):
    """Records alternate between two partitions with independent offsets. Only the last is late."""
    minutes = [*range(240), 3]
    records = [
        meter_message(
            make_reading(
                ((1000 if n % 2 else 0) + n // 2) * 65536 + n % 2, at(minute), n
            )
        )
        for n, minute in enumerate(minutes)
    ]
    settings = make_service_settings(spark, tmp_path, records)
    counts = Counter()
    monkeypatch.setattr(KafkaSource, "stream", settings.source.stream)
    kafka_settings = replace(settings, source=KafkaSource("made-up-host", "raw"))
    Service(
        spark,
        kafka_settings,
        monitor=lambda batch, batch_counts: counts.update(batch_counts),
    ).run()
    assert counts == Counter(late=1, emitted=230, waiting=10, emitted_windows=23)
    assert (
        collect_sorted_rows(settings.power.read(spark), "power_consumed")
        == [(9000,)] * 23
    )


def test_example_settings_configure_kafka_and_jdbc_from_environment(monkeypatch):
    for name in ("KAFKA_SERVERS", "JDBC_URL", "JDBC_USER", "JDBC_PASSWORD"):
        monkeypatch.setenv(name, f"made-up-{name.lower()}")
    settings = ServiceSettings.from_toml(REPO_ROOT / "examples" / "service.toml")
    assert settings.power_feed.source == KafkaSource(
        "made-up-kafka_servers", "sensors-power"
    )
    assert isinstance(settings.meter_feed.sink, FolderSink)
    assert settings.power.options["password"] == "made-up-jdbc_password"
    assert settings.quarantine == FolderSink("hdfs:///telemetry/service/quarantine")
    assert "made-up-jdbc_password" not in repr(settings)

    monkeypatch.delenv("JDBC_URL")
    with pytest.raises(KeyError, match="JDBC_URL"):
        ServiceSettings.from_toml(REPO_ROOT / "examples" / "service.toml")


def test_cli_serve_ingests_json_source_from_settings_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    message = make_message(1, at(1).isoformat(), KITCHEN_TOPIC, {"temperature": 19.5})
    (tmp_path / "inbox" / "first.json").write_text(json.dumps(message))
    (tmp_path / "service.toml").write_text(
        f'folder = "{tmp_path}"\n'
        f'source = {{ path = "{tmp_path}/inbox", format = "json" }}\n'
        f'temperatures = {{ path = "{tmp_path}/elsewhere" }}\n'
    )
    cli.main(["serve", str(tmp_path / "service.toml")])
    output_df = FolderSink(f"{tmp_path}/elsewhere").read(spark)
    assert collect_sorted_rows(output_df, "observed_at", "room", "temperature") == [
        (at(1), "kitchen", 19.5)
    ]


def test_cli_run_applies_and_validates_job_settings(spark, tables, tmp_path):
    command = [
        "run",
        "power_history",
        tables(telemetry=map(meter_message, WINDOW_BOUNDARY_READINGS)),
    ]
    cli.main([*command, "window_minutes=30", "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
    for invalid_setting in ("minutes=30", "window_minutes=soon"):
        with pytest.raises(SystemExit, match="window_minutes"):
            cli.main([*command, invalid_setting])


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__
    readme = (REPO_ROOT / "README.md").read_text()
    assert [name for name in jobs.__all__ if f"`{name}`" not in readme] == []
