"""Results do not depend on the session time zone."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dnslens.functions.timecols import utc_day, utc_iso, utc_month
from dnslens.operators import recent, reports
from tests.conftest import data_root


@pytest.fixture()
def los_angeles(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/Los_Angeles")
    yield spark
    spark.conf.set(key, before)


def test_utc_text_and_buckets(los_angeles):
    df = los_angeles.sql("SELECT timestamp_micros(1767225599000001) AS ts UNION ALL "
                         "SELECT timestamp_micros(1767225600000000)")
    rows = df.select(utc_iso(F.col("ts")).alias("a"), utc_iso(F.col("ts"), False).alias("b"),
                     utc_month(F.col("ts")).alias("m"), utc_day(F.col("ts")).cast("string").alias("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("2025-12-31T23:59:59.000001", "2025-12-31T23:59:59.000001", 202512, "2025-12-31"),
        ("2026-01-01T00:00:00.000000", "2026-01-01T00:00:00", 202601, "2026-01-01")]


def test_reports_match_a_utc_session(spark):
    ev = spark.read.parquet(os.path.join(data_root(), "odd", "dns_events.parquet"))
    as_of = datetime(2026, 1, 1, tzinfo=timezone.utc)
    utc = ([tuple(r) for r in recent.recent_report(ev, 20).collect()],
           sorted(map(tuple, reports.period_stats(ev, as_of=as_of).collect())))
    key = "spark.sql.session.timeZone"
    spark.conf.set(key, "Asia/Kolkata")
    try:
        other = ([tuple(r) for r in recent.recent_report(ev, 20).collect()],
                 sorted(map(tuple, reports.period_stats(ev, as_of=as_of).collect())))
    finally:
        spark.conf.set(key, "UTC")
    assert other == utc
