"""Tests comparing each job with its SQL definition on realistic, edge-case and empty tables.

The edge-case tables are processed with every key split into slices, with an extra restart for
streaming jobs, and in a time zone whose UTC offset is not a whole number of hours.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import create_slicing_session, write_tables
from tests.comparison import assert_matches_definition
from wattloom import jobs
from wattloom.definitions import has_definition
from wattloom.streaming.replay import SEGMENTS_SETTING

CASES = [
    (job, dataset)
    for job in jobs.__all__
    for dataset in ("realistic", "awkward", "empty")
    if has_definition(job) or dataset == "empty"
]


def check(job, session, folder, may_be_empty):
    result_df = getattr(jobs, job)(session, folder)
    if has_definition(job):
        assert_matches_definition(result_df, job, folder, may_be_empty)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Run the selected cases concurrently, because one small job leaves most cores idle."""
    slicing_session = create_slicing_session(spark)
    slicing_session.conf.set(SEGMENTS_SETTING, "3")
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
    inputs = {
        "realistic": (spark, data_dir, False),
        "awkward": (slicing_session, edge_case_dir, False),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty")), True),
    }
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in selected_items]
    pool = ThreadPoolExecutor(5)
    yield {
        (job, dataset): pool.submit(check, job, *inputs[dataset])
        for job, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(outcomes, case):
    outcomes[case].result()
