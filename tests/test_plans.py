"""Physical plans: top-k without a full sort, scans with pushed filters, no Python in reports."""

import os
from datetime import datetime, timezone

import pytest

from dnslens.operators import archive_reports as ar
from dnslens.operators import counters, events, reports
from tests.conftest import data_root

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ev(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "dns_events.parquet"))


@pytest.fixture(scope="module")
def flat(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "dns_archive.parquet"))


def test_top_lists_take_ordered(ev):
    for df in (reports.top_clients(ev), reports.top_domains(ev, 10, 24, AS_OF)):
        p = plan(df)
        assert "TakeOrderedAndProject" in p and "Exchange rangepartitioning" not in p


def test_lookback_filter_reaches_the_scan(ev, flat):
    p = plan(events.lookback(ev, 24, AS_OF))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in p
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan(
        ar.archive_top_clients(flat, 10, 24, AS_OF))


def test_scans_read_only_needed_columns(ev):
    p = plan(reports.client_counts(ev))
    assert "ReadSchema: struct<packet_id:bigint,src_ip:string>" in p


@pytest.mark.parametrize("build", [
    lambda ev: reports.overview(ev), lambda ev: reports.period_stats(ev, as_of=AS_OF),
    lambda ev: reports.ranked_domains(ev), lambda ev: counters.expiring_counts(ev, "30 days", AS_OF),
    lambda ev: reports.protocol_split(ev), lambda ev: reports.distinct_members(ev),
])
def test_batch_reports_have_no_python_stage(ev, build):
    p = plan(build(ev))
    assert not any(node in p for node in PYTHON_NODES)


def test_limits_are_checked(ev):
    assert reports.top_clients(ev, 0).count() == 0
    with pytest.raises(ValueError):
        reports.top_domains(ev, -1)
