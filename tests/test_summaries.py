"""Reports from daily summaries equal those from all events, and read only the days they need."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dnslens.operators.events import distinct_events
from dnslens.plans import refresh, summaries
from dnslens.schemas import EVENTS
from dnslens.session import hold
from dnslens.sources import archive
from tests.compare import norm


def rows_of(table):
    return sorted((norm(tuple(r)) for r in table.collect()), key=repr)


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    """(events, archive, summaries): archived in two parts, of which the second touches days that the first one has."""
    events = spark.read.parquet(os.path.join(odd_dir, "dns_events.parquet"))
    root = str(tmp_path_factory.mktemp("store"))
    stored, path = f"{root}/archive", f"{root}/summaries"
    for part in (0, 1):
        archive.write_archive(events.filter(F.col("packet_id") % 2 == part), stored)
        assert summaries.update_summaries(spark, stored, path)
    assert summaries.update_summaries(spark, stored, path) == []
    return events, stored, path


@pytest.mark.parametrize("as_of", [datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2025, 12, 20, 13, 5, tzinfo=timezone.utc)])
def test_reports_equal_those_from_all_events(spark, store, as_of):
    events, stored, path = store
    until = distinct_events(events).filter(F.col("ts") <= F.lit(as_of))
    with summaries.SummarisedArchive(spark, stored, path, as_of).reports() as tables:
        expected = refresh.report_tables(until, as_of)
        assert list(tables) == list(expected)
        for name, table in expected.items():
            assert tables[name].columns == table.columns, name
            assert rows_of(tables[name]) == rows_of(table), name


def test_old_events_are_not_read(spark, store):
    _, stored, path = store
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        with summaries.SummarisedArchive(spark, stored, path, datetime(2026, 1, 1, tzinfo=timezone.utc)).reports() as tables:
            plans = "\n".join(t._jdf.queryExecution().executedPlan().toString() for t in tables.values())
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = {line for line in plans.splitlines() if "FileScan" in line and "dimension" not in line}
    assert scans and all("GreaterThanOrEqual(ts" in scan and "month" in scan.split("PartitionFilters")[1] for scan in scans)


def test_a_late_event_renews_its_own_day(spark, store):
    events, stored, path = store
    late = events.filter(F.col("ts") < "2025-09-01").limit(1).withColumn("packet_id", F.lit(-5).cast("long"))
    archive.write_archive(late, stored)
    assert summaries.update_summaries(spark, stored, path) == [late.first()["ts"].astimezone(timezone.utc).date()]


def test_choices_extend_the_default_reports(spark, tmp_dir, odd_dir):
    events = spark.read.parquet(os.path.join(odd_dir, "dns_events.parquet"))
    as_of = datetime(2026, 1, 1, tzinfo=timezone.utc)
    refresh.refresh_choices(events, tmp_dir, as_of)
    values = {(r.report, r.row_key, r.measure): r.text if r.number is None else r.number
              for r in refresh.latest_reports(spark, tmp_dir).collect()}
    day = {(f"24/{r.record_type}", "count"): r["count"] for r in refresh.reports.period_record_types(events, 24, as_of).collect()}
    assert {k[1:]: v for k, v in values.items() if k[0] == "period_types" and k[1].startswith("24/") and k[2] == "count"} == day
    first = refresh.recent.recent_report(events, 50).collect()
    assert [values["recent_events", str(r.position), "domain"] for r in first] == [r.domain for r in first]
    assert {k[1] for k in values if k[0] == "recent_events"} == {str(i) for i in range(1, 101)}


def test_a_refresh_holds_what_its_reports_share(spark, store):
    _, stored, path = store
    snapshot = summaries.SummarisedArchive(spark, stored, path, datetime(2026, 1, 1, tzinfo=timezone.utc))
    with snapshot.reports() as tables:
        for name in ("overview", "protocol_split", "client_summary", "domain_summary"):
            held = tables[name]._jdf.queryExecution().withCachedData().collectLeaves().mkString()
            assert held.startswith("InMemoryRelation [clients"), name
        assert snapshot.spans.storageLevel.useMemory
    assert not snapshot.spans.storageLevel.useMemory


def test_a_held_table_has_partitions_for_its_size(spark):
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(key)
    held = hold(spark.range(100).groupBy((F.col("id") % 10).alias("k")).count())
    try:
        assert held.count() == 10
        assert held.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark.conf.get(key) == before
    finally:
        held.unpersist()


@pytest.mark.parametrize("empty", [False, True])
def test_written_reports_are_counted(spark, tmp_dir, odd_dir, empty):
    events = spark.createDataFrame([], EVENTS) if empty else spark.read.parquet(os.path.join(odd_dir, "dns_events.parquet"))
    written = refresh.refresh_reports(events, tmp_dir, datetime(2026, 1, 1, tzinfo=timezone.utc)).collect()
    assert len(written) == 13
    assert {r.report: r.rows for r in written} == {r.report: spark.read.parquet(r.path).count() for r in written}
