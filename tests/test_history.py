"""Failing names on small built packets, repair of the stores, and reports kept current by a stream."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from dnslens.plans import refresh, stream_jobs
from dnslens.plans.repair import repair_stores, repaired_contents
from dnslens.schemas import EVENT_COLUMNS
from dnslens.sources import archive, event_log
from tests.conftest import data_root

T0 = datetime(2025, 9, 1, tzinfo=timezone.utc)


def test_repair_restores_each_event_once(spark, tmp_dir):
    ev = spark.read.parquet(os.path.join(data_root(), "odd", "dns_events.parquet"))
    latest = ev.agg(F.max("ts")).first()[0].astimezone(timezone.utc)
    kept = latest - timedelta(days=20)
    held, logged = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "log")
    third = F.col("packet_id") % 3
    archive.write_archive(ev.filter(third != 0), held)
    event_log.write_event_log(ev.filter((third != 1) & (F.col("ts") >= F.lit(kept))), logged)
    want = sorted((r.packet_id for r in ev.filter((third != 0) | (F.col("ts") >= F.lit(kept)))
                   .select("packet_id").distinct().collect()))
    recent = sorted(r.packet_id for r in ev.filter(F.col("ts") >= F.lit(kept)).select("packet_id").distinct().collect())
    for _ in range(2):
        repair_stores(spark, held, logged, latest, 20)
        rows = repaired_contents(spark, held, logged).collect()
        assert sorted(r.packet_id for r in rows if r.store == "archive") == want
        assert sorted(r.packet_id for r in rows if r.store == "event_log") == recent
        assert all(r.restored == (r.packet_id % 3 == (0 if r.store == "archive" else 1)) for r in rows)
    values = {r.packet_id: tuple(r) for r in ev.select(*EVENT_COLUMNS).collect()}
    assert all(tuple(r)[1:-1] == values[r.packet_id] for r in rows)


def test_streamed_reports_equal_batch_reports(spark):
    folder = os.path.join(data_root(), "odd")
    got = stream_jobs.stream_refresh_reports(spark, folder)
    cells = {(r.report, r.row_key, r.measure): r.number if r.text is None else r.text for r in got.collect()}
    ev = spark.read.parquet(os.path.join(folder, "dns_events.parquet"))
    from dnslens.plans.tables import report_instant
    want = {}
    for name, table in refresh.report_tables(ev, report_instant(ev, "ts")).items():
        key = refresh.REPORT_KEYS.get(name)
        for row in table.collect():
            for column, value in row.asDict().items():
                if column != key:
                    want[name, str(row[key]) if key else "", column] = value
    assert cells == want
