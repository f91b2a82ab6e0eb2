"""Test the corpus jobs and the pipeline on persisted tables."""

import pytest
from pyspark.sql.functions import avg, expr
from tests.comparison import assert_matches_definition
from tests.llm.samples import documents
from wattloom.llm import queries
from wattloom.workspace import stored


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "benchmark", "pages"):
        spark.read.parquet(f"{data_dir}/{table}.parquet").limit(0).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job", ["archived_pages", "benchmark_overlap", "repeated_lines"]
)
def test_job_matches_sql_definition(spark, data_dir, job):
    assert_matches_definition(getattr(queries, job)(spark, data_dir), job, data_dir)


def test_quality_scores_are_accurate_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, data_dir).where("held_out").join(labels, "doc_id")
    )
    assert held_out.agg(avg(expr("int(predicted = quality)"))).first()[0] >= 0.95
