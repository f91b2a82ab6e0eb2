"""Merges are idempotent and give the same table however the input is batched."""

import pytest
from pyspark.sql.functions import lit

from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import at, make_dataframe, logged, make_reading, collect_sorted_rows
from tests.comparison import assert_matches_definition
from wattloom import jobs
from wattloom.plans.merges import firmware as firmware_merge
from wattloom.plans.merges.firmware import FirmwareHistory
from wattloom.plans.merges.temperatures import TemperatureTable, compact
from wattloom.sinks.layered_table import LayeredTable


@pytest.mark.parametrize(
    "job",
    [
        "temperature_feed_upsert",
        "power_feed_upsert",
        "power_late_correction_upsert",
        "firmware_history_merge",
        "power_backfill_resolutions",
    ],
)
def test_rerun_into_same_output_dir_is_idempotent(spark, tables, tmp_path, job):
    input_dir = tables(**generate_edge_case_tables(seed=2))
    getattr(jobs, job)(spark, input_dir, str(tmp_path))
    assert_matches_definition(
        getattr(jobs, job)(spark, input_dir, str(tmp_path)), job, input_dir
    )


def test_temperature_corrections_can_arrive_in_any_order(spark, tmp_path):
    table = TemperatureTable(spark, str(tmp_path))

    def make_batch(*temperatures):
        rows = [logged(at(minute), value) for minute, value in enumerate(temperatures)]
        return make_dataframe(spark, "temperature_log", rows)

    table.merge(make_batch(20.0, 25.0).withColumn("seq", lit(2)))
    table.merge(make_batch(20.0, 21.0))
    table.merge(make_batch(30.0, 31.0, 32.0).withColumn("seq", lit(1)))
    assert collect_sorted_rows(table.read(), "temperature", "outcome") == [
        (20.0, "unchanged"),
        (25.0, "updated"),
        (32.0, "inserted"),
    ]


def test_late_readings_split_and_shift_stored_firmware_periods(spark, tmp_path):
    history = FirmwareHistory(spark, str(tmp_path))
    batches = [
        [(1, 10, 1.0), (2, 20, 1.0), (3, 30, 1.0), (4, 50, 2.0)],
        [(5, 20, 9.0)],
        [(6, 40, 2.0), (7, 5, 1.0)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            make_reading(seq, at(minute), update_info={"installed_version": version})
            for seq, minute, version in batch
        ]
        history.merge(make_dataframe(spark, "meter_readings", rows), str(batch_id))
    assert collect_sorted_rows(history.read().drop("meter_serial_number", "state")) == [
        (1, 1.0, at(5), at(20), 3),
        (2, 9.0, at(20), at(30), 1),
        (3, 1.0, at(30), at(40), 1),
        (4, 2.0, at(40), None, 2),
    ]


def test_firmware_merge_writes_only_changed_periods(spark, tmp_path):
    history = FirmwareHistory(spark, str(tmp_path), log_buckets=4)
    readings = [
        make_reading(
            n, at(n % 10), meter=str(n // 10), update_info={"installed_version": n % 10}
        )
        for n in range(500)
    ]
    history.merge(make_dataframe(spark, "meter_readings", readings), "first")
    history.merge(
        make_dataframe(spark, "meter_readings", [readings[73] | {"seq": 500}]), "second"
    )
    written_df = spark.read.parquet(f"{tmp_path}/firmware_periods/load=1-2")
    assert collect_sorted_rows(
        written_df, "meter_serial_number", "period_no", "readings"
    ) == [("7", 4, 2)]
    assert history.read().count() == 500


def test_firmware_log_read_pushes_down_compact_filter_and_prunes_buckets(
    spark, tmp_path, capsys
):
    history = FirmwareHistory(spark, str(tmp_path))
    firmware = {"installed_version": 1.0}
    readings = [
        make_reading(n, at(n), meter=str(n % 300), update_info=firmware)
        for n in range(600)
    ]
    readings_df = make_dataframe(spark, "meter_readings", readings)
    history.merge(readings_df, "first")
    replay_starts_df = readings_df.where("seq = 0 OR seq > 300").withColumnRenamed(
        "ts", "since"
    )

    recent_df = history._sightings_since(replay_starts_df)
    recent_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts" in plan
    assert plan.count(" >= ") <= 4
    assert {row.seq for row in recent_df.collect()} >= {0, *range(301, 600)}
    assert recent_df.where("seq < 300").select("bucket").distinct().count() == 1


def make_version_readings(spark, *rows):
    """Build one meter's readings DataFrame from (seq, minute, installed version) tuples."""
    readings = [
        make_reading(
            seq,
            None if minute is None else at(minute),
            update_info={"installed_version": v},
        )
        for seq, minute, v in rows
    ]
    return make_dataframe(spark, "meter_readings", readings)


def test_merge_looks_up_only_prior_observations_and_sorts_only_hours_with_changes(
    spark, tmp_path, monkeypatch
):
    lookup_row_counts, sorted_row_counts = [], []
    join_lookup = firmware_merge.join_lookup
    number_runs = firmware_merge.number_runs

    def spy_join_lookup(df, *args):
        lookup_row_counts.append(df.count())
        return join_lookup(df, *args)

    def spy_number_runs(series, *columns, **kwargs):
        sorted_row_counts.append(series.rows.count())
        return number_runs(series, *columns, **kwargs)

    monkeypatch.setattr(firmware_merge, "join_lookup", spy_join_lookup)
    monkeypatch.setattr(firmware_merge, "number_runs", spy_number_runs)
    history = FirmwareHistory(spark, str(tmp_path))
    rows = [(n, n, 1.0 if n < 450 else 2.0) for n in range(600)]
    history.merge(make_version_readings(spark, *rows[:300]), "first")
    history.merge(make_version_readings(spark, *rows[300:], (600, 297, 1.0)), "second")

    assert collect_sorted_rows(history.read().drop("meter_serial_number", "state")) == [
        (1, 1.0, at(0), at(450), 451),
        (2, 2.0, at(450), None, 150),
    ]
    assert lookup_row_counts == [3]
    # First merge: five single-version hours, pre-aggregated to one row each. Second merge: one
    # retained period, five single-version hours and the 60 readings from the hour of the update.
    assert sorted_row_counts == [5, 1 + 5 + 60]


def test_firmware_merge_handles_nulls_duplicates_and_empty_batch(spark, tmp_path):
    history = FirmwareHistory(spark, str(tmp_path))
    batches = [
        [
            (1, 0, None),
            (1, 0, None),
            (2, None, 7.0),
            (3, 61, None),
            (4, 61, 1.0),
            (5, 62, None),
        ],
        [],
        [(6, 130, None), (6, 130, None), (7, None, 7.0), (8, 170, None)],
        [(9, 150, 1.0), (10, 20, None)],
        [(11, 140, None), (12, 160, None), (None, 171, None)],
    ]
    for batch_id, batch in enumerate(batches):
        batch_df = make_version_readings(spark, *batch)
        null_meter_df = batch_df.withColumn(
            "meter_serial_number", lit(None).cast("string")
        )
        history.merge(batch_df.union(null_meter_df), str(batch_id))
    assert collect_sorted_rows(history.read().drop("meter_serial_number", "state")) == [
        (1, None, at(0), at(61), 4),
        (2, 1.0, at(61), at(62), 1),
        (3, None, at(62), at(150), 4),
        (4, 1.0, at(150), at(160), 1),
        (5, None, at(160), None, 3),
    ]


def test_firmware_merge_retry_after_failed_upsert_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(table, changes):
        raise OSError("lost")

    history = FirmwareHistory(spark, str(tmp_path))
    original_method_limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    for batch_id, batch in enumerate(
        [[(1, 10, 1.0), (2, 30, 1.0)], [(3, 20, 2.0), (4, 70, 1.0)]]
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
            patch.setattr(LayeredTable, "upsert", fail_upsert)
            history.merge(make_version_readings(spark, *batch), str(batch_id))
        history.merge(make_version_readings(spark, *batch), str(batch_id))
    assert collect_sorted_rows(history.read(), "period_no", "readings") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == original_method_limit


def test_compacting_one_day_preserves_other_partitions(spark, tmp_path):
    first_day = [logged(at(0)), logged(at(0)), logged(at(0), voltage=1)]
    compact(
        make_dataframe(spark, "temperature_log", [*first_day, logged(at(days=1), 5.0)]),
        str(tmp_path),
    )
    compacted_df = compact(
        make_dataframe(spark, "temperature_log", [logged(at(days=1), 6.0)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(compacted_df, "temperature", "voltage") == [
        (6.0, 3000),
        (20.0, 1),
        (20.0, 3000),
    ]
