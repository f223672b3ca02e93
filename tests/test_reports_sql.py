"""Each job with a SQL statement of its result must return the same rows."""

import os

import pytest

from dnslens.plans import expected_sql, jobs, sql_names, storage_jobs, stream_jobs
from tests.compare import duck, duck_rows, same_rows, spark_rows
from tests.conftest import data_root

ORDERED = {"record_type_stats", "recent_report", "archive_recent_queries", "archive_record_types",
           "archive_protocols", "live_record_types", "top_clients", "top_domains", "top_record_types",
           "top_domains_last_day", "live_top_clients", "live_top_domains", "archive_top_clients",
           "archive_top_domains", "recent_queries", "recent_feed"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job = getattr(jobs, name, None) or getattr(storage_jobs, name, None) or getattr(stream_jobs, name)
    got = spark_rows(job(spark, data_dir))
    want = duck_rows(duck(data_dir), expected_sql(name))
    assert len(got) == len(want)
    assert same_rows(got, want, ordered=name in ORDERED)
