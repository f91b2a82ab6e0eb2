"""Compare ordered operators with sequential implementations, with keys split into many slices."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
    when,
)

from tests.builders import at, collect_sorted_rows
from wattloom.operators import intervals, series, skew
from wattloom.operators.deadband import apply_deadband
from wattloom.operators.intervals import as_of_join, split_spans
from wattloom.operators.ranks import value_at_quantile, build_cumulative_histogram
from wattloom.operators.runs import number_runs
from wattloom.operators.series import Series
from wattloom.operators.skew import join_lookup

HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "cold", None]), st.none() | st.integers(-3, 3)
    ),
    min_size=20,
    max_size=60,
)


def make_series(spark, pairs):
    rows = [
        {"key": key, "seq": seq, "value": value}
        for seq, (key, value) in enumerate(pairs)
    ]
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows), "key STRING, seq LONG, value LONG"
    )
    return Series.of(df, ["key"], ["seq"])


@HYPOTHESIS_SETTINGS
@given(pairs=KEYED_VALUES)
@example(pairs=[(None, 1), *[(None, None)] * 20, (None, 2)])
def test_window_functions_match_sequential_scan(slicing, pairs):
    scanned = make_series(slicing, pairs).scan(
        previous=series.lag("seq"),
        following=series.lead("seq"),
        latest_before=series.latest_before("value"),
        highest_before=series.highest_before("value"),
        total_before=series.sum_before("value"),
        highest=series.series_max("value"),
        total=series.total("value"),
    )
    expected = []
    for seq, (key, _) in enumerate(pairs):
        key_indices = [index for index, pair in enumerate(pairs) if pair[0] == key]
        values = {
            index: pairs[index][1]
            for index in key_indices
            if pairs[index][1] is not None
        }
        preceding_values = [value for index, value in values.items() if index < seq]
        expected.append(
            (
                seq,
                max((index for index in key_indices if index < seq), default=None),
                min((index for index in key_indices if index > seq), default=None),
                preceding_values[-1] if preceding_values else None,
                max(preceding_values, default=None),
                sum(preceding_values),
                max(values.values(), default=None),
                sum(values.values()) if values else None,
            )
        )
    assert collect_sorted_rows(scanned.rows.drop("key", "value")) == expected


@HYPOTHESIS_SETTINGS
@given(pairs=KEYED_VALUES)
def test_runs_are_numbered_across_slices(slicing, pairs):
    expected = []
    for key in {key for key, _ in pairs}:
        rows = [
            (seq, value) for seq, (row_key, value) in enumerate(pairs) if row_key == key
        ]
        for run, (_, run_rows) in enumerate(
            groupby(rows, key=lambda row: row[1]), start=1
        ):
            expected += [(seq, run) for seq, _ in run_rows]
    numbered = number_runs(make_series(slicing, pairs), "value")
    assert collect_sorted_rows(numbered.rows, "seq", "run") == sorted(expected)


def test_hot_key_is_sliced_evenly_despite_skewed_sort_columns(spark):
    """A third of the rows share one key and, except for one extreme outlier, one timestamp."""
    df = spark.range(900_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key"),
        timestamp_seconds(when(col("id") == 0, 0).otherwise(1_700_000_000)).alias("ts"),
        (col("id") * col("id")).alias("seq"),
    )
    slice_sizes_df = (
        Series.of(df, ["key"], ["ts", "seq"]).slices.groupBy("key", "_slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 900_000 / 20
    assert slice_sizes_df.where("key >= 0").count() == 1000


def test_scan_is_correct_with_thousands_of_slices(slicing, monkeypatch):
    monkeypatch.setattr(skew, "_slices", lambda spark: skew.MAX_SLICES)
    df = slicing.range(100_000).select(lit("only").alias("key"), col("id").alias("seq"))
    scanned = Series.of(df, ["key"], ["seq"]).scan(earlier=series.sum_before(lit(1)))
    mismatch_count_expr = count_if(col("earlier") != col("seq"))
    slice_count, mismatch_count = scanned.slices.agg(
        count_distinct("_slice"), mismatch_count_expr
    ).first()
    assert 20_000 < slice_count <= skew.MAX_SLICES
    assert mismatch_count == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join_and_spreads_hot_key_across_partitions(slicing, how):
    slicing.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = (
        when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id")).alias("key")
    )
    skewed_df = slicing.range(0, 3000, numPartitions=6).select(join_key, "id")
    lookup_df = slicing.range(0, 3000, 2).select(
        col("id").alias("key"), expr("-id AS found")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    rows_with_partition_id = joined_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == 0}) == 6


def test_order_statistics_are_exact(slicing):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-20, 20) for _ in range(size)]
        for size in (1, 2, 10, 11, 300)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    histogram = build_cumulative_histogram(
        slicing.createDataFrame(rows, "size INT, value INT"), ["size"], "value"
    )
    quantiles_df = histogram.rows.groupBy("size").agg(
        F.max(value_at_quantile("value", 2)).alias("median"),
        F.max(value_at_quantile("value", 10)).alias("tenth"),
    )
    assert collect_sorted_rows(quantiles_df) == [
        (size, sorted(values)[(size - 1) // 2], sorted(values)[(size - 1) // 10])
        for size, values in groups.items()
    ]


@pytest.mark.parametrize("moves", [[0], [-1, 0, 1], [0, 0, 1], [-9, -5, -4, 4, 5, 9]])
@pytest.mark.parametrize(("size", "batch_rows"), [(600, 7), (12_000, 250)])
def test_deadband_matches_sequential_scan(slicing, moves, size, batch_rows):
    slicing.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(3)
    levels = {}
    anchors = {}
    pairs = []
    expected = []
    for seq in range(size):
        key = rng.choice(["hot", "hot", "hot", "warm", f"cold{seq % 20}"])
        level = levels[key] = levels.get(key, 0) + rng.choice(moves)
        if key not in anchors or abs(level - anchors[key][0]) >= 5:
            anchors[key] = (level, seq)
        pairs.append((key, level))
        expected.append((key, *anchors[key]))
    samples = make_series(slicing, pairs).with_columns(
        level=col("value"), at=col("seq")
    )
    actual = collect_sorted_rows(
        apply_deadband(samples, band=5), "key", "value", "at", "represents"
    )
    assert actual == sorted(
        (*anchor, count) for anchor, count in Counter(expected).items()
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_as_of_join_with_broadcast_and_sort_strategies(
    slicing, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(intervals, "MAX_BROADCAST_VERSIONS", broadcast_limit)
    versions = [("a", at(10), 1), ("a", at(20), 2), ("b", at(0), 3), (None, at(0), 4)]
    events = [
        ("a", 9),
        ("a", 10),
        ("a", 19),
        ("a", 20),
        ("a", 99),
        ("b", 1),
        ("c", 1),
        (None, 1),
    ]
    joined_df = as_of_join(
        slicing.createDataFrame(
            [(seq, key, at(minute)) for seq, (key, minute) in enumerate(events)],
            "seq BIGINT, key STRING, ts TIMESTAMP",
        ),
        slicing.createDataFrame(versions, "key STRING, since TIMESTAMP, value INT"),
        "key",
        "since",
        "version",
    )
    values = [
        value for _, value in collect_sorted_rows(joined_df, "seq", "version.value")
    ]
    assert values == [None, 1, 1, 2, 2, 3, None, None]


def test_spans_split_at_period_boundaries_including_before_epoch(spark):
    spans_df = spark.createDataFrame(
        [(1, -15, 10), (2, 10, 20), (3, 5, 5)], "id INT, a LONG, b LONG"
    )
    split_df = split_spans(spans_df, timestamp_millis("a"), timestamp_millis("b"), 10)
    result_df = split_df.select(
        "id", unix_millis("period_start").alias("start"), "overlap_ms"
    )
    assert collect_sorted_rows(result_df) == [
        (1, -20, 5),
        (1, -10, 10),
        (1, 0, 10),
        (2, 10, 10),
    ]
