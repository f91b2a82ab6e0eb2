"""Test sketch estimates against exact results and device groups against a brute-force search."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col, format_string, lit, when

from tests.builders import (
    KITCHEN_TOPIC,
    at,
    make_dataframe,
    make_message,
    make_reading,
    collect_sorted_rows,
)
from wattloom import jobs
from wattloom.plans.traffic.audit import audit_fields
from wattloom.plans.traffic.identity import group_by_shared_address
from wattloom.plans.traffic.topics import (
    estimate_active_topics,
    find_frequent_topics,
    build_hourly_topic_sketches,
)


def test_finds_frequent_topics_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 200_000, col("id")
    topic = (
        when(row_id % 3 == 0, "flood")
        .when(row_id % 300 == 1, "busy")
        .when(row_id % 1500 == 2, "moderate")
        .otherwise(row_id.cast("string"))
    )
    keys_df = spark.range(total).select(
        format_string('{"payload":"%s"}', topic).alias("msg_key")
    )
    invalid_keys_df = spark.createDataFrame([(None,), ("{",)], "msg_key STRING")
    actual = collect_sorted_rows(find_frequent_topics(keys_df.union(invalid_keys_df)))
    assert [(name, total_messages) for name, _, total_messages in actual] == [
        ("busy", total),
        ("flood", total),
    ]
    for (_, estimate, _), exact_count in zip(actual, (667, 66_667), strict=True):
        assert abs(estimate - exact_count) <= 0.001 * total


def test_active_topics_are_counted_once_per_hour_and_day(slicing, tables, tmp_path):
    events = [
        (hour, f"plug{n}") for hour in (0, 1, 24) for n in range(hour * 100, 4000)
    ] * 2
    events += [(48, "")]
    messages = [
        make_message(seq, at(hours=hour), topic, None)
        for seq, (hour, topic) in enumerate(events)
    ]
    input_dir = tables(telemetry=[*messages, {"seq": -1, "ts": at(0), "msg_key": None}])
    topics_by_period = defaultdict(list)
    for hour, topic in events:
        topics_by_period["hour", at(hours=hour)].append(topic)
        topics_by_period["day", at(days=hour // 24)].append(topic)

    jobs.approx_active_devices(slicing, input_dir, str(tmp_path))
    estimates = collect_sorted_rows(
        jobs.approx_active_devices(slicing, input_dir, str(tmp_path))
    )
    assert [row[1:4] for row in estimates] == sorted(
        (*key, len(v)) for key, v in topics_by_period.items()
    )
    for _, grain, period_start, _, estimate in estimates:
        exact_count = len(set(topics_by_period[grain, period_start]))
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_active_topic_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    key = format_string('{"payload":"plug%d"}', "id").alias("msg_key")
    unique_df = spark.range(0, 30_000, numPartitions=1).select(
        lit(at(0)).alias("ts"), key
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimate_active_topics(build_hourly_topic_sketches(df)), "active_topics"
        )
        for df in (unique_df, unique_df.union(unique_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_power_quantiles_are_within_rank_error_bound(slicing, tables):
    rng = random.Random(4)
    meters = ["hot"] * 30_000 + ["small"] * 7 + ["lone"]
    readings = [
        make_reading(n, at(0), va=rng.expovariate(0.01), meter=m)
        for n, m in enumerate(meters)
    ]
    ignored_readings = [
        make_reading(-1, at(0), va=None),
        make_reading(-2, at(0), meter=None),
    ]
    actual = collect_sorted_rows(
        jobs.approx_power_quantiles(
            slicing, tables(meter_readings=readings + ignored_readings)
        )
    )
    assert [row[1:4] for row in actual] == [
        ("fleet", "", len(meters)),
        *[
            ("meter", meter, sample_count)
            for meter, sample_count in sorted(Counter(meters).items())
        ],
    ]
    for _, _, meter, sample_count, *estimates in actual:
        group_readings = [
            row for row in readings if meter in ("", row["meter_serial_number"])
        ]
        values = sorted(row["apparent_power"] for row in group_readings)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                bisect_left(values, estimate) <= (quantile + 0.005) * sample_count + 1
            )
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * sample_count - 1
            )


def test_device_groups_match_brute_force_connected_components(spark):
    rng = random.Random(5)
    chain_topics = rng.sample([f"chain{n}" for n in range(200)], 200)
    edges = [
        (name, f"link{n + step}")
        for n, name in enumerate(chain_topics)
        for step in (0, 1)
    ]
    edges += [(f"spoke{n}", "hub") for n in range(300)] * 2
    for _ in range(99):
        edges.append(
            (rng.choice("aBé😀") + str(rng.randrange(30)), str(rng.randrange(99)))
        )

    components = []
    for topic, address in edges:
        connected = [c for c in components if topic in c[0] or address in c[1]]
        topics = {topic}.union(*[c[0] for c in connected])
        addresses = {address}.union(*[c[1] for c in connected])
        components = [c for c in components if c not in connected] + [
            (topics, addresses)
        ]
    expected = [
        (topic, min(topics), len(topics), len(addresses))
        for topics, addresses in components
        for topic in topics
    ]
    edges_df = spark.createDataFrame(edges, "topic STRING, address STRING")
    assert collect_sorted_rows(group_by_shared_address(edges_df)) == sorted(expected)


def test_audit_counts_duplicate_fields_once_and_distinguishes_unusual_names(spark):
    bodies = ['{"battery": 1, "battery": "2", "": null, "a.b": 1e400, "A.b": {}}', "{}"]
    messages = [
        make_message(seq, at(), KITCHEN_TOPIC, body) for seq, body in enumerate(bodies)
    ]
    audit_df = (
        audit_fields(make_dataframe(spark, "telemetry", messages))
        .where("n_absent < 2")
        .drop("route")
    )
    assert collect_sorted_rows(audit_df) == [
        ("", False, 1, 1, 0, 0, 0, 0),
        ("A.b", False, 1, 0, 0, 0, 0, 1),
        ("a.b", False, 1, 0, 1, 0, 0, 0),
        ("battery", True, 1, 0, 0, 1, 0, 0),
    ]
