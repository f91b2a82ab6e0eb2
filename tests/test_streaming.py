"""Streaming tests for batch boundaries, restarts and crashes. Malformed messages are synthetic."""

from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import (
    KITCHEN_TOPIC,
    WINDOW_BOUNDARY_RESULTS,
    WINDOW_BOUNDARY_READINGS,
    at,
    make_feed_message,
    make_dataframe,
    make_message,
    make_reading,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_definition, assert_same_table, run_sql
from wattloom import jobs
from wattloom.definitions import load_definition
from wattloom.operators import shapes
from wattloom.operators.decode import decode_telemetry
from wattloom.schemas import TABLES
from wattloom.sinks.folder import FolderSink
from wattloom.sources.streams import FolderSource
from wattloom.sources.tables import read_table
from wattloom.streaming.jobs.alerts import SilenceAlerts, start_overload_episodes
from wattloom.streaming.jobs.dedup import deduplicate_messages
from wattloom.streaming.jobs.power import start_windows_by_meter, windows_with_grace
from wattloom.streaming.replay import SEGMENT_BYTES_SETTING, Replay
from wattloom.streaming.runner import Runner
from wattloom.streaming.steps import start_screened_append


class StreamHarness:
    """A test stream with manually supplied batches and a new runner for each query start."""

    def __init__(self, spark, base_dir, table_name):
        self._spark = spark
        self._folder = base_dir
        self._table = table_name
        self._loads = count()
        self.stream = FolderSource(f"{base_dir}/inbox").stream(
            spark, TABLES[table_name]
        )
        self.sink = FolderSink(f"{base_dir}/out")

    @property
    def runner(self):
        return Runner(f"{self._folder}/checkpoint")

    def send(self, *rows):
        batch_df = make_dataframe(self._spark, self._table, rows)
        FolderSink(f"{self._folder}/inbox").append(batch_df, str(next(self._loads)))


class FailingSink:
    """A sink wrapper that raises OSError before or after writing a batch."""

    def __init__(self, sink, after_delivery):
        self._sink = sink
        self._after_delivery = after_delivery

    def append(self, df, load_id):
        if self._after_delivery:
            self._sink.append(df, load_id)
        raise OSError("lost")


@pytest.fixture
def meters(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "meter_readings")


@pytest.fixture
def raw(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "telemetry")


def rollback_last_commit(checkpoint_dir):
    """Rewind a checkpoint to just before the commit of the last batch that had input."""
    offset_files = sorted(
        checkpoint_dir.glob("offsets/[0-9]*"), key=lambda path: int(path.name)
    )
    offsets = [path.read_text().splitlines()[-1] for path in offset_files]
    last_batch_id = offsets.index(offsets[-1])
    for log_name, first_batch_id in [
        ("commits", last_batch_id),
        ("offsets", last_batch_id + 1),
    ]:
        for batch_id in range(first_batch_id, len(offset_files)):
            (checkpoint_dir / log_name / str(batch_id)).unlink()
            (checkpoint_dir / log_name / f".{batch_id}.crc").unlink(missing_ok=True)
    return checkpoint_dir / "commits" / str(last_batch_id)


def read_power_rows(spark, sink):
    return collect_sorted_rows(
        sink.read(spark).drop("meter_serial_number", "window_start")
    )


def test_window_is_emitted_in_same_batch_as_closing_reading(spark, meters):
    row_counts = []
    for row in WINDOW_BOUNDARY_READINGS:
        meters.send(row)
        start_windows_by_meter(
            meters.stream, meters.sink, meters.runner
        ).awaitTermination()
        row_counts.append(meters.sink.read(spark).count())
    assert row_counts == [0, 0, 0, 0, 1, 1, 2, 2, 3]
    assert read_power_rows(spark, meters.sink) == WINDOW_BOUNDARY_RESULTS


@pytest.mark.parametrize("after_delivery", [False, True])
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    spark, meters, after_delivery
):
    meters.send(*WINDOW_BOUNDARY_READINGS[:2])
    start_windows_by_meter(meters.stream, meters.sink, meters.runner).awaitTermination()
    meters.send(*WINDOW_BOUNDARY_READINGS[2:7])
    failing_sink = FailingSink(meters.sink, after_delivery)
    with pytest.raises(StreamingQueryException, match="lost"):
        start_windows_by_meter(
            meters.stream, failing_sink, meters.runner
        ).awaitTermination()
    meters.send(*WINDOW_BOUNDARY_READINGS[7:])
    start_windows_by_meter(meters.stream, meters.sink, meters.runner).awaitTermination()
    assert read_power_rows(spark, meters.sink) == WINDOW_BOUNDARY_RESULTS


@pytest.mark.parametrize(
    "job",
    [
        "stream_dedup_consecutive",
        "stream_device_registry_upsert",
        "stream_ingest_metrics",
        "stream_power_temperature_join",
        "stream_room_climate_sliding",
        "stream_silence_alerts",
        "stream_window_metrics",
    ],
)
def test_reprocessing_written_but_uncommitted_batch_is_idempotent(
    spark, tables, tmp_path, job
):
    input_dir = tables(**generate_edge_case_tables(seed=3))
    getattr(jobs, job)(spark, input_dir, str(tmp_path))
    commit_file = rollback_last_commit(tmp_path / "checkpoint")
    assert_matches_definition(
        getattr(jobs, job)(spark, input_dir, str(tmp_path)), job, input_dir
    )
    assert commit_file.exists()


def test_replay_resumes_with_newly_appended_rows(spark, tables, tmp_path):
    for row_count in (0, 4, len(WINDOW_BOUNDARY_READINGS)):
        input_dir = tables(meter_readings=WINDOW_BOUNDARY_READINGS[:row_count])
        windows_df = jobs.stream_power_by_meter(spark, input_dir, str(tmp_path))
    assert (
        collect_sorted_rows(windows_df.drop("meter_serial_number", "window_start"))
        == WINDOW_BOUNDARY_RESULTS
    )


def test_replay_splits_large_table_into_evenly_sized_batches(spark, data_dir, tmp_path):
    session = spark.newSession()
    size_bytes = Path(data_dir, "meter_readings.parquet").stat().st_size
    session.conf.set(SEGMENT_BYTES_SETTING, size_bytes // 5 + 1)
    replay = Replay(session, data_dir, "meter_readings", str(tmp_path), ["seq"])
    batches = [
        collect_sorted_rows(replay.table("inbox").read_load(session, n))
        for n in replay.deliveries()
    ]
    all_rows = collect_sorted_rows(
        read_table(session, data_dir, "meter_readings"), "seq"
    )
    assert [row for batch in batches for row in batch] == all_rows
    assert max(map(len, batches)) < 1.05 * len(all_rows) / 5


def test_resuming_open_windows_with_different_duration_fails(meters):
    meters.send(*WINDOW_BOUNDARY_READINGS[:2])
    start_windows_by_meter(meters.stream, meters.sink, meters.runner).awaitTermination()
    meters.send(*WINDOW_BOUNDARY_READINGS[2:])
    with pytest.raises(
        StreamingQueryException, match="checkpoint is from other settings"
    ):
        start_windows_by_meter(
            meters.stream, meters.sink, meters.runner, 15
        ).awaitTermination()


def test_run_removes_only_its_own_outdated_snapshots(spark, tmp_path):
    df = spark.range(1)
    Runner(str(tmp_path)).state("s").save(0, df)
    state = Runner(str(tmp_path)).state("s")
    for batch_id in range(5):
        state.save(batch_id, df)
    assert FolderSink(f"{tmp_path}/carried/s").loads(spark) == {"0", "3", "4"}


def test_query_progress_reports_batch_decode_metrics(raw, tmp_path):
    raw.send(
        make_message(1, at(1), KITCHEN_TOPIC, {}),
        make_message(2, at(2), KITCHEN_TOPIC, "{bad"),
    )
    quarantine = FolderSink(f"{tmp_path}/quarantine")
    query = start_screened_append(
        decode_telemetry(raw.stream),
        shapes.temperature_columns(),
        raw.sink,
        quarantine,
        raw.runner,
    )
    query.awaitTermination()
    metrics = query.lastProgress.observedMetrics["decoded"]
    assert (metrics.messages, metrics.invalid) == (2, 1)


@pytest.mark.parametrize(
    ("drop_unchanged", "counts", "consumed"),
    [(True, (7, 1, 2, 1, 2, 1, 1), 1000), (False, (7, 1, 0, 2, 2, 2, 1), 0)],
)
def test_window_metrics_account_for_every_meter_message(
    spark, tables, tmp_path, drop_unchanged, counts, consumed
):
    samples = [(0, 1), (1, 1), (2, "full"), (10, 1), (3, 2), (11, 3), (4, 4)]
    messages = [
        make_feed_message(seq, at(minute), "a", {"current_summ_delivered": kwh})
        for seq, (minute, kwh) in enumerate(samples)
    ]
    input_dir = tables(meter_feed=[*messages, make_feed_message(9, at(), None, {})])
    totals_df = jobs.stream_window_metrics(
        spark, input_dir, str(tmp_path), 10, drop_unchanged
    )
    assert collect_sorted_rows(totals_df) == [
        (None, 1, 1, 0, 0, 0, 0, 0),
        ("a", *counts),
    ]
    assert collect_sorted_rows(
        FolderSink(f"{tmp_path}/power").read(spark), "power_consumed"
    ) == [(consumed,)]


def test_window_accepts_late_readings_until_grace_period_expires(spark, meters):
    def process_batch(*rows):
        meters.send(*rows)
        meters.runner.start_files(windows_df, meters.sink.path).awaitTermination()
        output_df = spark.read.schema(windows_df.schema).parquet(meters.sink.path)
        return collect_sorted_rows(
            output_df, "window_start", "samples", "power_consumed"
        )

    windows_df = windows_with_grace(meters.stream)
    just_before_expiry = make_reading(2, at(70, milliseconds=-1), meter="other")
    assert (
        process_batch(
            make_reading(1, at(1), 1.0),
            just_before_expiry,
            make_reading(3, at(999), meter=None),
        )
        == []
    )
    assert process_batch(make_reading(4, at(0), 1.5)) == []
    assert process_batch(make_reading(5, at(70), meter="other")) == [(at(0), 2, 500)]
    assert process_batch(make_reading(6, at(2), 9.0)) == [(at(0), 2, 500)]


def test_windows_are_exact_when_readings_arrive_within_grace_period(spark, data_dir):
    expected = run_sql(
        f"""WITH {load_definition("meter_windows")},
        overdue AS (
            SELECT series, epoch_ms(start_ms) AS window_start FROM clocked
            QUALIFY max(ms) OVER (ORDER BY seq) >= start_ms + 4200000
        )
        SELECT series AS meter_serial_number, window_start::TIMESTAMPTZ AS window_start, samples,
               observed_at, current_summ_delivered, power_consumed, apparent_power
        FROM windows_with_late ANTI JOIN overdue USING (series, window_start)
        WHERE epoch_ms(window_start) + 4200000 <= (SELECT max(ms) FROM clocked)""",
        data_dir,
    )
    join_keys = ["meter_serial_number", "window_start"]
    actual = jobs.stream_power_with_grace(spark, data_dir).toArrow()
    assert_same_table(
        actual.join(expected.select(join_keys), join_keys, join_type="left semi"),
        expected,
    )
    assert max(actual["window_start"].to_pylist()) == max(
        expected["window_start"].to_pylist()
    )


def test_deduplicates_across_restarts_for_two_full_days(spark, raw):
    def make_duplicates(first_seq):
        key_value_pairs = [
            ("a", "b"),
            ("ab", ""),
            ("ab", None),
            (None, "ab"),
            (None, None),
        ] * 40
        return [
            {"seq": first_seq + n, "ts": at(0), "msg_key": key, "msg_value": value}
            for n, (key, value) in enumerate(key_value_pairs)
        ]

    two_days_later = make_message(500, at(hours=48), "t", "later")
    at_cutoff = make_message(900, at(0), "t", "new")
    for batch in (
        [*make_duplicates(0), two_days_later],
        [two_days_later | {"seq": 501}],
        [*make_duplicates(600), at_cutoff],
    ):
        raw.send(*batch)
        raw.runner.start_files(
            deduplicate_messages(raw.stream), raw.sink.path
        ).awaitTermination()
    expected_df = make_dataframe(
        spark, "telemetry", [*make_duplicates(0)[:5], two_days_later, at_cutoff]
    ).drop("seq")
    assert collect_sorted_rows(
        spark.read.parquet(raw.sink.path).drop("seq")
    ) == collect_sorted_rows(expected_df)


def test_redelivery_dedup_emits_one_message_per_duplicate_group(spark, data_dir):
    input_rows = run_sql(
        "SELECT seq, ts, msg_key, sha256(msg_value) FROM telemetry", data_dir
    )
    input_rows = {tuple(row.values()) for row in input_rows.to_pylist()}
    output_rows = collect_sorted_rows(jobs.stream_redelivery_dedup(spark, data_dir))
    assert set(output_rows) <= input_rows
    assert Counter(row[1:] for row in output_rows) == Counter(
        {row[1:] for row in input_rows}
    )


def test_open_overload_episode_persists_across_restarts(spark, meters):
    batches = [
        [(1, 0, 31)],
        [(2, 5, 45), (3, 4, 10)],
        [(4, 5, 10)],
        [(5, 9, 30), (6, 12, 50)],
    ]
    for batch in batches:
        meters.send(
            *[
                make_reading(seq, at(minute), rms_current=amperes, available_power=30.0)
                for seq, minute, amperes in batch
            ]
        )
        start_overload_episodes(
            meters.stream, meters.sink, meters.runner
        ).awaitTermination()
    assert collect_sorted_rows(meters.sink.read(spark)) == [
        ("001", at(0), at(9), 2, 45)
    ]


def test_silence_alerts_transition_from_open_to_closed_or_withdrawn(spark, meters):
    def process_batch(first_seq, **minute_by_meter):
        indexed_samples = enumerate(minute_by_meter.items(), first_seq)
        meters.send(
            *[
                make_reading(seq, at(minute), meter=meter)
                for seq, (meter, minute) in indexed_samples
            ]
        )
        alerts = SilenceAlerts(spark, meters.sink.path, meters.runner)
        alerts.start(meters.stream).awaitTermination()
        return collect_sorted_rows(
            alerts.table.read(), "meter_serial_number", "status"
        ), collect_sorted_rows(alerts.read())

    assert process_batch(0, away=0, delayed=0, steady=30) == ([], [])
    assert process_batch(10, steady=40) == (
        [("away", "open"), ("delayed", "open")],
        [("away", at(0), None, 2_400_000), ("delayed", at(0), None, 2_400_000)],
    )
    assert process_batch(20, away=45, delayed=20) == (
        [("away", "closed"), ("delayed", "withdrawn")],
        [("away", at(0), at(45), 2_700_000)],
    )


def test_replay_partitions_each_batch_of_sorted_table_across_cores(
    spark, tables, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    input_dir = tables(
        meter_readings=[
            make_reading(seq, at()) for seq in range(2 * num_cores * 11_000)
        ]
    )
    replay = Replay(spark, input_dir, "meter_readings", str(tmp_path), ["seq"])
    assert len(list(replay.deliveries())) == 2
    seqs_per_file = [
        pq.read_table(path)["seq"].to_pylist()
        for path in tmp_path.glob("inbox/*/*.parquet")
    ]
    assert sorted(seq for seqs in seqs_per_file for seq in seqs) == list(
        range(2 * num_cores * 11_000)
    )
    assert max(map(len, seqs_per_file)) == 11_000
