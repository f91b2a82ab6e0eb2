"""Tests for physical plan properties that determine how the jobs scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_table
from wattloom import jobs, workspace
from wattloom.operators import intervals, shapes
from wattloom.operators.decode import decode_route, filter_valid
from wattloom.paths import SharedPath
from wattloom.sources.tables import read_table
from wattloom.workspace import (
    SHARED_FOLDER_SETTING,
    resolve_output_folder,
    scratch,
    stored,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_decoding_avoids_shuffles_python_udfs_and_repeated_parsing(
    spark, data_dir, plan_of
):
    decoded_df = decode_route(read_table(spark, data_dir, "telemetry"), "temperature")
    valid_df = filter_valid(decoded_df).select(shapes.temperature_columns())
    plan = plan_of(valid_df.where("humidity > 0 AND battery < 9 AND seq > 5"))
    assert not [
        name
        for name in extract_operators(plan)
        if "Exchange" in name or "Python" in name
    ]
    assert plan.count("from_json") == plan_of(valid_df).count("from_json")
    assert "GreaterThan(seq,5)" in plan


@pytest.mark.parametrize(
    "job",
    [
        "daily_energy_local",
        "dedup_consecutive",
        "late_readings",
        "power_after_dedup",
        "time_weighted_power",
        "window_running_updates",
        "window_samples",
    ],
)
def test_ordered_reports_prune_columns_and_use_one_scan_and_shuffle(
    spark, data_dir, plan_of, job
):
    plan = plan_of(getattr(jobs, job)(spark, data_dir))
    operators = extract_operators(plan)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") <= 5


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("counter_faults", 3),
        ("daily_energy_local", 3),
        ("dedup_consecutive", 1),
        ("energy_reconciliation", 4),
        ("late_readings", 1),
        ("power_after_dedup", 2),
        ("stuck_sensors", 3),
        ("window_running_updates", 2),
    ],
)
def test_slicing_hot_keys_adds_no_table_scans(
    spark, slicing, data_dir, plan_of, job, shuffles
):
    baseline_plan, sliced_plan = (
        plan_of(getattr(jobs, job)(session, data_dir)) for session in (spark, slicing)
    )
    assert "_across_" in sliced_plan
    assert sliced_plan.count(") Scan parquet") == baseline_plan.count(") Scan parquet")
    assert extract_operators(sliced_plan).count("Exchange") <= shuffles


def test_topic_report_reads_only_message_keys(spark, data_dir, plan_of):
    plan = plan_of(jobs.approx_chatty_topics(spark, data_dir))
    assert "ReadSchema: struct<msg_key:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        "appliance_disaggregation",
        "consumption_anomalies",
        "damp_episodes",
        "energy_cost_by_tariff",
        "heating_signature",
        "standby_load",
    ],
)
def test_tables_over_size_limit_are_not_broadcast(
    spark, data_dir, plan_of, monkeypatch, job
):
    broadcast_result = getattr(jobs, job)(spark, data_dir).toArrow()
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(intervals, "MAX_BROADCAST_VERSIONS", 0)
    result_df = getattr(jobs, job)(session, data_dir)
    operators = extract_operators(plan_of(result_df))
    assert not [
        name for name in operators if "Broadcast" in name or "Cartesian" in name
    ]
    assert_same_table(result_df.toArrow(), broadcast_result)


def test_output_folder_defaults_to_configured_shared_folder(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, "hdfs://cluster/shared/")
    assert resolve_output_folder(session, "job").startswith(
        "hdfs://cluster/shared/wattloom/job-"
    )
    assert resolve_output_folder(session, "job", "chosen") == "chosen"


def test_scratch_tables_are_deleted_on_scope_exit_unless_retained(spark):
    def check_exist(*dfs):
        return [SharedPath(spark, df.inputFiles()[0]).exists() for df in dfs]

    existing_df = stored(spark.range(3), "before")
    with scratch():
        with scratch() as retain:
            intermediate_df = stored(existing_df, "working")
            result_df = retain(intermediate_df, "result")
        assert check_exist(existing_df, intermediate_df, result_df) == [
            True,
            False,
            True,
        ]
    assert check_exist(existing_df, result_df) == [True, False]


def test_cluster_without_shared_folder_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        resolve_output_folder(SimpleNamespace(conf={}, sparkContext=context), "job")
