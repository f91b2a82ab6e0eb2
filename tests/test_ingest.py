"""Tests for the on-disk output of the ingest jobs. All malformed messages are synthetic."""

from tests.builders import (
    KITCHEN_TOPIC,
    METER_TOPIC,
    at,
    make_dataframe,
    make_message,
    collect_sorted_rows,
)
from wattloom import jobs
from wattloom.plans.ingest.archive import read_archive, write_archive
from wattloom.sinks.folder import FolderSink
from wattloom.sources.tables import read_table

BODY = {
    "battery": 87,
    "humidity": 45.5,
    "temperature": 21.25,
    "linkquality": 120,
    "voltage": 2985,
}
MESSAGES = [
    make_message(1, at(5), KITCHEN_TOPIC, BODY | {"last_seen": "2023-12-31T23:59:00Z"}),
    make_message(
        2,
        at(6),
        METER_TOPIC,
        {"update": {"state": "idle"}, "device": {"ieeeAddr": "0x1"}},
    ),
    make_message(3, at(7), "zigbee2mqtt/bridge/state", "online"),
    make_message(4, at(8), KITCHEN_TOPIC, "{bad"),
    make_message(5, at(days=1), METER_TOPIC, {}),
]


def stored(spark, output_dir, table_name):
    return FolderSink(f"{output_dir}/{table_name}").read(spark)


def test_valid_messages_are_appended_and_invalid_ones_quarantined(
    spark, tables, tmp_path
):
    history_df = jobs.temperature_history(
        spark, tables(telemetry=MESSAGES), str(tmp_path)
    )
    assert collect_sorted_rows(history_df) == [
        (1, at(5), "kitchen", 87, 45.5, 21.25, 120, 2985)
    ]
    assert collect_sorted_rows(stored(spark, tmp_path, "quarantine")) == [
        (
            4,
            at(8),
            KITCHEN_TOPIC,
            "bad_body",
            MESSAGES[3]["msg_key"],
            MESSAGES[3]["msg_value"],
        )
    ]


def test_named_load_is_idempotent(spark, tables, tmp_path):
    input_dir = tables(telemetry=MESSAGES)
    counts = [
        jobs.temperature_history(spark, input_dir, str(tmp_path), load_id).count()
        for load_id in ("2024/01/01", "2024/01/01", None)
    ]
    assert counts == [1, 1, 2]


def test_recovery_replays_each_quarantine_load_once(spark, tables, tmp_path):
    no_room_topic = "zigbee2mqtt/temp_spare"
    for seq in (10, 20):
        input_dir = tables(
            telemetry=[
                make_message(seq, at(), no_room_topic, BODY),
                make_message(-seq, at(), no_room_topic, ""),
            ]
        )
        jobs.temperature_history(spark, input_dir, str(tmp_path))
        recovered_df = jobs.quarantine_room_recovery(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(recovered_df, "seq", "room") == [
        (10, "spare"),
        (20, "spare"),
    ]
    assert (
        collect_sorted_rows(stored(spark, tmp_path, "unrecovered"), "reason")
        == [("bad_body",)] * 2
    )


def test_message_quarantined_by_two_jobs_is_recovered_once(spark, tables, tmp_path):
    no_room_topic = "zigbee2mqtt/temp_spare"
    input_dir = tables(
        telemetry=[
            make_message(1, at(), no_room_topic, BODY),
            make_message(2, at(), no_room_topic, ""),
        ]
    )
    for job in (
        jobs.temperature_history,
        jobs.meter_normalisation,
        jobs.quarantine_room_recovery,
    ):
        job(spark, input_dir, str(tmp_path))
    jobs.power_history(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(
        jobs.quarantine_room_recovery(spark, input_dir, str(tmp_path)), "seq"
    ) == [(1,)]
    assert collect_sorted_rows(stored(spark, tmp_path, "unrecovered"), "seq") == [(2,)]


def test_replay_combines_repairs_and_writes_each_reading_once(spark, tables, tmp_path):
    def with_raw_key(row, topic):
        return row | {"msg_key": topic}

    no_room_topic = "zigbee2mqtt/temp_ spare\n"
    cases = [
        (
            with_raw_key(make_message(0, at(), "", ' [{"battery":7}] '), no_room_topic),
            "bad_key",
            None,
            "temperature",
        ),
        (
            make_message(1, at(), METER_TOPIC, '[{"apparent_power":5}]'),
            "bad_body",
            None,
            "meter",
        ),
        (
            with_raw_key(make_message(2, at(), "", "online"), "zigbee2mqtt/bridge"),
            "bad_key",
            None,
            "unrouted",
        ),
        (
            with_raw_key(make_message(3, at(), "", {}), f" {KITCHEN_TOPIC}"),
            "bad_key",
            "bad_key",
            "rejected",
        ),
        (
            make_message(4, at(), "zigbee2mqtt/temp_", {}),
            "no_room",
            "no_room",
            "rejected",
        ),
        (
            make_message(5, at(), no_room_topic, "[{},{}]"),
            "no_room",
            "bad_body",
            "rejected",
        ),
        (
            make_message(6, at(), KITCHEN_TOPIC, "[[{}]]"),
            "bad_body",
            "bad_body",
            "rejected",
        ),
        (
            make_message(7, at(), KITCHEN_TOPIC, '[{"device":1}]'),
            "bad_body",
            "bad_field",
            "rejected",
        ),
    ]
    input_dir = tables(telemetry=[case[0] for case in cases])
    for _ in range(2):
        jobs.quarantine_invalid_messages(spark, input_dir, str(tmp_path))
        report_df = jobs.quarantine_replay(spark, input_dir, str(tmp_path))
    actual = collect_sorted_rows(
        report_df, "seq", "original_reason", "remaining_reason", "outcome"
    )
    assert actual == [(row["seq"], *expected) for row, *expected in cases]
    repaired_rows = collect_sorted_rows(
        report_df, "seq", "room", "battery", "voltage", "apparent_power"
    )[:3]
    assert repaired_rows == [
        (0, " spare\n", 7, 0, None),
        (1, None, None, None, 5),
        (2, *[None] * 4),
    ]
    stored_rows = collect_sorted_rows(
        stored(spark, tmp_path, "replay_outcomes"), "seq", "ts", "msg_key", "msg_value"
    )
    assert stored_rows == [tuple(case[0].values()) for case in cases]


def test_reports_can_read_ingested_tables(spark, tables, tmp_path):
    input_dir = tables(telemetry=MESSAGES)
    output_dir = str(tmp_path)
    for job in (
        jobs.meter_normalisation,
        jobs.temperature_history,
        jobs.temperature_history,
    ):
        job(spark, input_dir, output_dir)
    meters_df = read_table(spark, output_dir, "meter_readings")
    assert collect_sorted_rows(
        meters_df, "seq", "update_info.state", "device.ieeeaddr"
    ) == [
        (2, "idle", "0x1"),
        (5, None, None),
    ]
    compacted_df = jobs.temperature_log_compaction(spark, output_dir)
    assert collect_sorted_rows(compacted_df, "room", "rows_in", "rows_kept") == [
        ("kitchen", 2, 1)
    ]


def test_strict_ingest_stops_writing_at_first_invalid_message(spark, tables, tmp_path):
    report_df = jobs.strict_ingest_stop(
        spark, tables(telemetry=MESSAGES[::-1]), str(tmp_path)
    )
    assert collect_sorted_rows(report_df) == [(4, at(8), "bad_body", 1, 1, 1, 2)]
    assert collect_sorted_rows(stored(spark, tmp_path, "temperatures"), "seq") == [(1,)]
    assert collect_sorted_rows(stored(spark, tmp_path, "meters"), "seq") == [(2,)]


def test_strict_ingest_stops_at_json_with_trailing_data(spark, tables):
    input_dir = tables(
        telemetry=[
            make_message(1, at(), KITCHEN_TOPIC, '{"battery":1}],"x":[1'),
            MESSAGES[1],
        ]
    )
    assert collect_sorted_rows(jobs.strict_ingest_stop(spark, input_dir)) == [
        (1, at(), "bad_body", 0, 0, 0, 2)
    ]


def test_strict_ingest_of_valid_messages_does_not_stop(spark, tables):
    report_df = jobs.strict_ingest_stop(
        spark, tables(telemetry=[*MESSAGES[:3], MESSAGES[4]])
    )
    assert collect_sorted_rows(report_df) == [(None, None, None, 1, 2, 1, 0)]


def test_archive_writes_are_lossless_and_idempotent(slicing, tmp_path):
    texts = [None, "", " ", "a\nb\r \x00\\", '"😀"', "x" * 300_000]
    edge_case_messages = [
        {"seq": 10 + seq, "ts": at(milliseconds=-1), "msg_key": text, "msg_value": text}
        for seq, text in enumerate(texts)
    ]
    telemetry_df = make_dataframe(
        slicing, "telemetry", [*MESSAGES, *edge_case_messages]
    )
    write_archive(telemetry_df, str(tmp_path))
    write_archive(telemetry_df.where("seq = 5"), str(tmp_path), compression="gzip")
    assert collect_sorted_rows(
        read_archive(slicing, str(tmp_path)), *telemetry_df.columns
    ) == collect_sorted_rows(telemetry_df)
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("route=*/day=*")
    ) == [
        "route=meter/day=2024-01-01",
        "route=meter/day=2024-01-02",
        "route=no_topic/day=2023-12-31",
        "route=temperature/day=2024-01-01",
        "route=unrouted/day=2024-01-01",
    ]
