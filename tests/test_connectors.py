"""Tests for sources and sinks. The database is an embedded, in-memory Derby instance."""

import shutil
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, raise_error, when, xxhash64

from tests.builders import (
    at,
    epoch_ms,
    make_feed_message,
    make_dataframe,
    collect_sorted_rows,
)
from wattloom.paths import SharedPath
from wattloom.sinks import keyed_table
from wattloom.sinks.folder import FolderSink
from wattloom.sinks.kafka import to_kafka_records
from wattloom.sinks.keyed_table import KeyedTable
from wattloom.sinks.layered_table import LayeredTable
from wattloom.sources.streams import from_kafka_records
from wattloom.sources.tables import split_by_seq_range

COUNTS_SCHEMA = "id LONG, n LONG"


@pytest.fixture
def database():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def tens(spark, tmp_path):
    """Return a keyed table partitioned by floor(id / 10)."""
    partition_col = floor(col("id") / 10).alias("tens")
    return KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], partition_col)


def counts(spark, **counts_by_id):
    rows = [(int(name.removeprefix("id")), n) for name, n in counts_by_id.items()]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def test_folder_sink_commits_nothing_on_failed_load(spark, tmp_path):
    table = FolderSink(str(tmp_path))
    failing_col = when(col("id") < 7, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        table.append(spark.range(8).select(failing_col.alias("id")), "first")
    assert table.loads(spark) == set()
    table.append(spark.range(8), "first")
    assert table.read(spark).count() == 8


def test_upsert_rewrites_only_affected_partitions(spark, tens, tmp_path):
    tens.upsert(counts(spark, id1=1, id2=1, id11=1))
    unaffected_files = set((tmp_path / "tens=1").iterdir())
    tens.upsert(counts(spark, id2=5, id21=5))
    assert collect_sorted_rows(tens.read(), "id", "n") == [
        (1, 1),
        (2, 5),
        (11, 1),
        (21, 5),
    ]
    assert set((tmp_path / "tens=1").iterdir()) == unaffected_files


def test_upsert_failure_during_partition_replacement_loses_no_data(
    spark, tens, tmp_path
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "tens=0")
        raise OSError("lost")

    tens.upsert(counts(spark, id1=1, id2=1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed_table, "replace_partitions", delete_partition_and_fail)
        tens.upsert(counts(spark, id2=6, id11=5))
    tens.upsert(counts(spark, id3=3))
    tens.upsert(counts(spark, id11=7))
    assert collect_sorted_rows(tens.read(), "id", "n") == [
        (1, 1),
        (2, 6),
        (3, 3),
        (11, 7),
    ]


@pytest.mark.parametrize("step", ["rename", "remove"])
def test_sums_are_correct_after_crash_during_layer_commit_or_compaction(
    spark, tmp_path, step
):
    def raise_os_error(*_):
        raise OSError("lost")

    def open_table():
        return LayeredTable(
            spark, str(tmp_path), COUNTS_SCHEMA, ["id"], {"n": F.sum}, max_layers=1
        )

    table = open_table()
    table.upsert(counts(spark, id1=1, id2=1), 0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, step, raise_os_error)
        table.upsert(counts(spark, id2=5, id11=5), 1)
    table = open_table()
    table.upsert(counts(spark, id2=5, id11=5), 1)
    table.upsert(counts(spark, id1=2), 2)
    table.upsert(counts(spark, id11=2), 3)
    assert collect_sorted_rows(table.read()) == [(1, 3), (2, 6), (11, 7)]


def test_small_upserts_to_large_layered_table_have_low_write_amplification(
    spark, tmp_path
):
    table = LayeredTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], max_layers=3)
    table.upsert(spark.range(300_000).withColumn("n", xxhash64("id")))
    base_file_sizes = {
        file: file.stat().st_size for file in tmp_path.rglob("*.parquet")
    }
    new_file_sizes = {}
    for n in [*range(7), None]:
        table.upsert(counts(spark, id5=n))
        new_file_sizes |= {
            f: f.stat().st_size
            for f in tmp_path.rglob("*.parquet")
            if f not in base_file_sizes
        }
    assert sum(new_file_sizes.values()) < sum(base_file_sizes.values()) / 100
    assert len(list(tmp_path.iterdir())) <= 3
    assert collect_sorted_rows(table.read().where("id = 5")) == [(5, None)]
    assert table.read().count() == 300_000


def test_kafka_round_trip_preserves_event_time_and_order(spark):
    feed_df = make_dataframe(
        spark,
        "power_feed",
        [make_feed_message(seq, at(-seq), "é", "{}") for seq in (9, 7, 8)],
    )
    records_df = to_kafka_records(feed_df).withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(3),
            "offset": lit(2).cast("long"),
            "timestamp": lit(at(99)),
        }
    )
    received_df = from_kafka_records(records_df).select(feed_df.columns)
    assert [tuple(row) for row in received_df.collect()] == collect_sorted_rows(feed_df)
    null_headers = lit(None).cast(records_df.schema["headers"].dataType)
    headerless_df = from_kafka_records(records_df.withColumn("headers", null_headers))
    assert collect_sorted_rows(headerless_df, "seq", "ts", "ts_ms")[0] == (
        2 * 65536 + 3,
        at(99),
        epoch_ms(at(99)),
    )


def test_seq_ranges_cover_each_row_once_and_preserve_earlier_boundaries(spark):
    df = spark.range(-5, 95).withColumnRenamed("id", "seq")
    ranges = split_by_seq_range(df, 4, earlier=["10"])
    assert ranges[0][0] == "10"
    assert [
        seq for _, range_df in ranges for (seq,) in collect_sorted_rows(range_df)
    ] == list(range(-5, 95))
