"""Jobs that stream a table of many small files take them together instead of one by one."""

import os

import pytest

from dnslens.plans import stream_jobs
from tests.test_streaming import split_table

FILES = 4


def data_batches(checkpoint):
    """How many micro-batches took files, by the log of the file source."""
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "sources", "0")))


@pytest.mark.parametrize("job", [
    stream_jobs.stream_refresh_reports,
    stream_jobs.stream_traffic_rate,
    stream_jobs.running_counts,
    stream_jobs.stream_fanout,
    stream_jobs.running_uniques,
    stream_jobs.recent_feed,
    stream_jobs.stream_expiring_counts,
])
def test_small_files_share_a_micro_batch(spark, tmp_dir, monkeypatch, job):
    split_table("dns_events", os.path.join(tmp_dir, "dns_events.parquet"), FILES)
    root = os.path.join(tmp_dir, "store")
    monkeypatch.setattr(stream_jobs, "scratch_path", lambda spark, label: root)
    assert job(spark, tmp_dir).count() > 0
    assert data_batches(os.path.join(root, "_checkpoint")) == 1
