"""Tests for the ML jobs: held-out accuracy, data leakage and recovery of synthetic patterns."""

import math
import random
from statistics import fmean, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, get, sort_array, to_date, when

from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import at, make_dataframe, logged, make_reading, collect_sorted_rows
from tests.comparison import assert_same_table, run_sql
from wattloom import jobs
from wattloom.definitions import load_definition
from wattloom.functions.clock import HOUR_MS, periods_since_epoch
from wattloom.models.anomalies import score_hourly_anomalies
from wattloom.models.clusters import refine_clusters
from wattloom.models.disaggregation import disaggregate
from wattloom.models.forecast import forecast_last_day
from wattloom.models.imputation import impute_hours
from wattloom.operators.readings import hourly_loads
from wattloom.sinks.folder import FolderSink
from wattloom.sources.tables import read_table, read_tables


@pytest.fixture(params=["realistic", "awkward"])
def any_dir(request, data_dir, tables):
    return (
        data_dir
        if request.param == "realistic"
        else tables(**generate_edge_case_tables(seed=4))
    )


def make_hourly_readings(**loads_by_meter):
    points = [
        (meter, *point)
        for meter, values in loads_by_meter.items()
        for point in enumerate(values)
    ]
    return [
        make_reading(seq, at(hours=hour), va=float(va), meter=meter)
        for seq, (meter, hour, va) in enumerate(points)
    ]


def mean_absolute_error(df, prediction_col, actual_col):
    return df.agg(avg(F.abs(col(prediction_col) - col(actual_col)))).first()[0]


def test_forecast_beats_mean_baseline_and_reports_both_errors(
    spark, data_dir, tmp_path
):
    forecasts_df = jobs.load_forecast(spark, data_dir, str(tmp_path))
    errors = [
        mean_absolute_error(forecasts_df, name, "actual_va")
        for name in ("predicted_va", "baseline_va")
    ]
    assert errors[0] <= 0.7 * errors[1]
    report = FolderSink(f"{tmp_path}/forecast_errors").read(spark).first()
    assert [report.model_error, report.baseline_error] == pytest.approx(errors)


def test_forecast_covers_every_hour_for_meters_with_history(slicing, any_dir):
    expected = run_sql(
        f"""WITH {load_definition("usable_readings")},
        last_day AS (SELECT max(ms) // 86400000 * 24 AS hour FROM loads),
        grid AS (
            SELECT meter_serial_number, avg(apparent_power) AS baseline_va,
                   (SELECT hour FROM last_day) + unnest(range(24)) AS hour
            FROM loads WHERE ms // 3600000 < (SELECT hour FROM last_day) GROUP BY 1
        )
        SELECT meter_serial_number, epoch_ms(hour * 3600000) AS hour_start,
               va AS actual_va, baseline_va
        FROM grid LEFT JOIN hourly_loads USING (meter_serial_number, hour)""",
        any_dir,
    )
    forecasts = jobs.load_forecast(slicing, any_dir).toArrow()
    assert_same_table(forecasts.drop_columns("predicted_va"), expected)
    assert all(0 <= value < math.inf for value in forecasts["predicted_va"].to_pylist())


def test_held_out_day_does_not_leak_into_forecast(spark, data_dir):
    readings_df = read_table(spark, data_dir, "meter_readings")
    is_last_day = to_date("ts") == readings_df.agg(F.max(to_date("ts"))).first()[0]
    perturbed_power = col("apparent_power") * when(is_last_day, 7).otherwise(1)
    before, after = (
        forecast_last_day(df)[0].drop("actual_va").toArrow()
        for df in (
            readings_df,
            readings_df.withColumn("apparent_power", perturbed_power).repartition(5),
        )
    )
    assert_same_table(after, before)


def test_imputation_beats_room_mean_baseline_and_reports_both_errors(
    spark, data_dir, tmp_path
):
    estimates_df = jobs.temperature_gap_imputation(spark, data_dir, str(tmp_path))
    errors = [
        mean_absolute_error(estimates_df, name, "actual")
        for name in ("estimate", "baseline")
    ]
    assert errors[0] <= 0.2 * errors[1]
    report = FolderSink(f"{tmp_path}/imputation_errors").read(spark).first()
    assert [report.model_error, report.baseline_error] == pytest.approx(errors)


def test_imputes_every_held_out_or_missing_hour_between_observations(slicing, any_dir):
    expected = run_sql(
        f"""WITH {load_definition("usable_climate")},
        hours AS (
            SELECT room, ms // 3600000 AS hour, avg(temperature) AS value FROM climate GROUP BY ALL
        ),
        grid AS (
            SELECT room, avg(value) AS baseline, unnest(range(min(hour) + 1, max(hour))) AS hour
            FROM hours WHERE hour % 10 <> 0 GROUP BY room
        )
        SELECT room, epoch_ms(hour * 3600000) AS hour_start, value AS actual, baseline
        FROM grid LEFT JOIN hours USING (room, hour) WHERE hour % 10 = 0 OR value IS NULL""",
        any_dir,
    )
    estimates = jobs.temperature_gap_imputation(slicing, any_dir).toArrow()
    assert_same_table(estimates.drop_columns("estimate"), expected)
    assert all(-40 <= value <= 80 for value in estimates["estimate"].to_pylist())


def test_held_out_hours_do_not_leak_into_imputation(spark, data_dir):
    log_df, rooms_df = (
        read_table(spark, data_dir, name) for name in ("temperature_log", "rooms")
    )
    is_held_out = periods_since_epoch("observed_at", HOUR_MS) % 10 == 0
    perturbed_df = log_df.withColumn(
        "temperature", when(is_held_out, 0.0).otherwise(col("temperature"))
    )
    before, after = (
        impute_hours(df, rooms_df)[0].drop("actual").toArrow()
        for df in (log_df, perturbed_df)
    )
    assert_same_table(after, before)


def test_gap_is_imputed_from_other_rooms_in_same_home(spark):
    rng = random.Random(6)
    temperatures = [rng.gauss(20, 2) for _ in range(480)]
    log_rows = [
        logged(at(hours=hour), value, room)
        for hour, value in enumerate(temperatures)
        for room in ("a", "b")
        if room == "b" or not 200 <= hour < 230
    ]
    rooms = [
        {"room": room, "meter_serial_number": "001", "outdoor": False} for room in "ab"
    ]
    estimates_df, _ = impute_hours(
        make_dataframe(spark, "temperature_log", log_rows),
        make_dataframe(spark, "rooms", rooms),
    )
    gap_df = estimates_df.where(periods_since_epoch("hour_start", HOUR_MS) % 10 != 0)
    ground_truth = {at(hours=hour): value for hour, value in enumerate(temperatures)}
    imputed = collect_sorted_rows(gap_df, "hour_start", "estimate")
    assert fmean(abs(ground_truth[hour] - value) for hour, value in imputed) < 0.3


def test_clustering_converges_and_is_deterministic(spark, data_dir, tmp_path):
    days = run_sql(
        f"""WITH {load_definition("usable_readings")},
        hours AS (
            SELECT meter_serial_number, day, ms // 3600000 AS hour, avg(apparent_power) AS va
            FROM loads WHERE apparent_power > 0 GROUP BY ALL
        )
        SELECT meter_serial_number, day, list(va ORDER BY hour) AS va
        FROM hours GROUP BY ALL HAVING count(*) = 24 ORDER BY ALL""",
        data_dir,
    ).to_pylist()
    assignments = collect_sorted_rows(
        jobs.load_profile_clusters(spark, data_dir, str(tmp_path))
    )
    assert [row[:2] for row in assignments] == [
        (day["meter_serial_number"], day["day"]) for day in days
    ]

    profiles = np.array([np.array(day["va"]) / sum(day["va"]) for day in days])
    labels = np.array([row[2] for row in assignments])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(labels)
    assert [row[3] for row in assignments] == pytest.approx(distances.min(axis=1))
    stored_centroids = collect_sorted_rows(
        FolderSink(f"{tmp_path}/centres").read(spark), "cluster", "centre"
    )
    assert np.allclose([centroid for _, centroid in stored_centroids], centroids)
    rerun_assignments = collect_sorted_rows(jobs.load_profile_clusters(spark, data_dir))
    assert [row[2] for row in rerun_assignments] == list(labels)


def test_clustering_separates_rare_profiles_and_is_scale_invariant(spark, tables):
    def make_profile(peak_hour, scale=100):
        return [scale * (9 if h == peak_hour else 1) for h in range(24)]

    homes = {f"copy{scale}": make_profile(0, scale) for scale in (100, 200, 400, 800)}
    homes |= {
        "b": make_profile(6),
        "c": make_profile(12),
        "d": make_profile(18),
        "incomplete": make_profile(3)[1:],
    }
    clusters_df = jobs.load_profile_clusters(
        spark, tables(meter_readings=make_hourly_readings(**homes))
    )
    assert sorted(
        n for _, n in collect_sorted_rows(clusters_df.groupBy("cluster").count())
    ) == [1, 1, 1, 4]
    single_meter_df = jobs.load_profile_clusters(
        spark, tables(meter_readings=make_hourly_readings(only=make_profile(1)))
    )
    assert collect_sorted_rows(single_meter_df, "cluster", "distance") == [(0, 0.0)]


def test_refinement_converges_from_poor_initialisation_without_empty_clusters(spark):
    profiles = [
        [n + offset, *[0.0] * 23]
        for n in (0.0, 10.0, 30.0, 70.0)
        for offset in (0, 1, 2)
    ]
    initial_df = spark.createDataFrame(
        [(profile, 2) for profile in profiles], "shape ARRAY<DOUBLE>, cluster INT"
    )
    clusters_df = (
        refine_clusters(initial_df, 4)
        .groupBy("cluster")
        .agg(sort_array(collect_list(get("shape", 0))))
    )
    assert collect_sorted_rows(clusters_df.drop("cluster")) == [
        ([n, n + 1, n + 2],) for n in (0, 10, 30, 70)
    ]


def brute_force_segments(points):
    def cost(segment):
        return pvariance([va for _, va in segment]) * len(segment)

    splits = [
        (cost(points[:n]) + cost(points[n:]), n) for n in range(24, len(points) - 23)
    ]
    if splits and cost(points) - min(splits)[0] > max(1, 0.1 * cost(points)):
        best_split = min(splits)[1]
        return brute_force_segments(points[:best_split]) + brute_force_segments(
            points[best_split:]
        )
    return [
        (
            points[0][0],
            points[-1][0],
            len(points),
            pytest.approx(fmean(v for _, v in points)),
        )
    ]


@pytest.mark.parametrize("planted", [False, True])
def test_change_points_match_brute_force_search(spark, data_dir, tables, planted):
    loads_by_meter = {
        "flat": [100] * 100,
        "short": [1] * 24 + [900] * 23,
        "tied": [100] * 24 + [200] * 2 + [300] * 24,
        "returns": [100] * 30 + [900] * 30 + [100] * 30,
        "slight": [100] * 24 + [100.25] * 24,
    }
    input_dir = (
        tables(meter_readings=make_hourly_readings(**loads_by_meter))
        if planted
        else data_dir
    )
    meters = run_sql(
        f"""WITH {load_definition("usable_readings")}
        SELECT meter_serial_number,
               list(to_timestamp(hour * 3600) ORDER BY hour), list(va ORDER BY hour)
        FROM hourly_loads GROUP BY ALL ORDER BY ALL""",
        input_dir,
    )
    assert collect_sorted_rows(jobs.load_change_points(spark, input_dir)) == [
        (meter, *segment)
        for meter, hours, values in map(dict.values, meters.to_pylist())
        for segment in brute_force_segments(list(zip(hours, values, strict=True)))
    ]


def test_injected_anomalies_rank_first_and_cold_snap_is_not_flagged(spark, tables):
    rng = random.Random(7)
    outdoor_temps = [
        -10 if 100 <= hour < 112 else 8 + 3 * math.sin(hour / 17) for hour in range(240)
    ]
    load = [
        500 + 900 * (hour % 24 == 19) + 200 * (15 - celsius) + rng.gauss(0, 30)
        for hour, celsius in enumerate(outdoor_temps)
    ]
    load[50] += 3000
    load[163] -= 900
    input_dir = tables(
        meter_readings=make_hourly_readings(
            measured=load, neighbour=load, new=[1, 9000]
        ),
        temperature_log=[
            logged(at(hours=h), float(c), "garden") for h, c in enumerate(outdoor_temps)
        ],
        rooms=[{"room": "garden", "meter_serial_number": "measured", "outdoor": True}],
    )
    anomalies_df = jobs.consumption_anomalies(spark, input_dir).withColumn(
        "high", col("score") > 0
    )
    assert collect_sorted_rows(
        anomalies_df, "meter_serial_number", "anomaly_rank", "hour_start", "high"
    ) == [
        (meter, *anomaly)
        for meter in ("measured", "neighbour")
        for anomaly in [(1, at(hours=50), True), (2, at(hours=163), False)]
    ]


def test_every_hour_of_every_meter_is_scored(spark, any_dir):
    inputs = read_tables(spark, any_dir, "meter_readings", "temperature_log", "rooms")
    scored_df = score_hourly_anomalies(*inputs)
    key_cols = ("meter_serial_number", "hour_start")
    assert collect_sorted_rows(
        scored_df.where("abs(score) < 1e12"), *key_cols
    ) == collect_sorted_rows(hourly_loads(inputs[0]), *key_cols)


@pytest.mark.parametrize("neighbours", [0, 3])
def test_detects_spike_with_only_two_days_of_history(spark, tables, neighbours):
    rng = random.Random(9)
    homes = {
        f"home{n}": [
            400 + 1200 * (hour % 24 == 19) + rng.gauss(0, 20) for hour in range(48)
        ]
        for n in range(neighbours + 1)
    }
    homes["home0"][30] += 3000
    anomalies_df = jobs.consumption_anomalies(
        spark, tables(meter_readings=make_hourly_readings(**homes))
    )
    assert collect_sorted_rows(anomalies_df, "meter_serial_number", "hour_start") == [
        ("home0", at(hours=30))
    ]


def compute_load_components(spark, loads):
    """Disaggregate one home's five-minute load samples and return the rows by component name."""
    readings = [
        make_reading(step, at(5 * step), va=va) for step, va in enumerate(loads)
    ]
    rows = disaggregate(make_dataframe(spark, "meter_readings", readings)).collect()
    return {row.component: row for row in rows}


def test_detects_six_hour_activation_spanning_midnight_and_nested_activations(spark):
    loads = np.full(5 * 288, 200.0)
    for step_at_10pm in range(264, 4 * 288, 288):
        loads[step_at_10pm : step_at_10pm + 72] += 3000
        for offset in (10, 30, 50):
            loads[step_at_10pm + offset : step_at_10pm + offset + 3] += 1000
    components = compute_load_components(spark, loads)
    assert components["appliance_1"][2:5] == pytest.approx((1000, 12, 1000 * 3))
    assert components["appliance_2"][2:5] == pytest.approx((3000, 4, 3000 * 24))
    assert components["heating"].energy_vah == 0


def test_detects_heating_with_single_home(spark):
    hours = np.arange(8 * 288) / 12
    outdoor_temps = 9 + 5 * np.sin(hours / 20) + 4 * np.sin((hours - 9) * np.pi / 12)
    heating_load = 200 * (15 - outdoor_temps).clip(0)
    evening_load = 900 * np.exp(-((hours % 24 - 19) ** 2) / 4)
    components = compute_load_components(spark, 200 + heating_load + evening_load)
    assert components["heating"].energy_vah == pytest.approx(
        heating_load.sum() / 12, rel=0.2
    )


def test_irregular_usage_is_not_classified_as_heating(spark):
    rng = random.Random(10)
    hours = np.arange(8 * 288) / 12
    usage_peaks = [
        rng.uniform(500, 2500)
        * np.exp(-((hours - 24 * day - rng.uniform(7, 22)) ** 2) / 2)
        for day in range(8)
        for _ in range(rng.randrange(4))
    ]
    assert (
        compute_load_components(spark, 200 + sum(usage_peaks))["heating"].share < 0.03
    )


def test_disaggregation_recovers_synthetic_components(spark):
    rng = random.Random(8)
    readings = []
    steps = range(6 * 288)
    heating_demand = [max(0.0, math.sin(step / 130)) for step in steps]
    for meter, heater_va in [("heated", 2000), ("also heated", 3000), ("unheated", 0)]:
        oven_starts = {day * 288 + rng.randrange(10, 130) for day in range(6)}
        pump_starts = {day * 288 + rng.randrange(150, 270) for day in range(6)}
        for step in steps:
            oven_va = 2400 * any(0 <= step - start < 9 for start in oven_starts)
            pump_va = 1000 * any(0 <= step - start < 3 for start in pump_starts)
            va = (
                200
                + heater_va * heating_demand[step]
                + oven_va
                + pump_va
                + rng.uniform(0, 10)
            )
            readings.append(
                make_reading(len(readings), at(5 * step), va=va, meter=meter)
            )

    components_df = disaggregate(make_dataframe(spark, "meter_readings", readings))
    components = {row[:2]: row for row in components_df.collect()}
    for meter in ("heated", "unheated"):
        assert components[meter, "always_on"].typical_va == pytest.approx(200, rel=0.05)
        for name, va, hours in [("appliance_1", 1000, 1.5), ("appliance_2", 2400, 4.5)]:
            appliance = components[meter, name]
            assert appliance.activations == 6
            assert (appliance.typical_va, appliance.energy_vah) == pytest.approx(
                (va, va * hours), rel=0.05
            )
    assert components["heated", "heating"].energy_vah == pytest.approx(
        2000 * sum(heating_demand) / 12, rel=0.15
    )
    assert components["unheated", "heating"].share < 0.03


def test_component_shares_sum_to_one(spark, any_dir):
    components_df = jobs.appliance_disaggregation(spark, any_dir)
    meter_stats = (
        components_df.groupBy("meter_serial_number")
        .agg(F.sum("share"), F.min("energy_vah"))
        .collect()
    )
    assert len(meter_stats) > 3
    assert all(
        total_share == pytest.approx(1) and min_energy >= 0
        for _, total_share, min_energy in meter_stats
    )
