"""Stored event documents: reading the write log against a Python twin, and log reports."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dnslens.operators import log_reports
from dnslens.sources import event_log as elog
from tests.conftest import data_root

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
REQUIRED = ("timestamp", "src_ip", "dst_ip", "protocol", "domain", "record_type", "is_query", "is_response")


def py_ts(text):
    t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (t if t.tzinfo else t.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)


def py_documents(rows):
    """Current valid documents as dicts, by entry_key."""
    latest = {}
    for r in rows:
        if r.entry_key not in latest or r.write_seq > latest[r.entry_key].write_seq:
            latest[r.entry_key] = r
    out, skips = {}, {"missing": 0, "corrupt": 0, "incomplete": 0}
    for key, r in latest.items():
        if r.doc is None:
            skips["missing"] += 1
            continue
        try:
            doc = json.loads(r.doc)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            skips["corrupt"] += 1
            continue
        ok = all(doc.get(f) is not None for f in REQUIRED)
        if ok:
            try:
                ts = py_ts(doc["timestamp"])
            except (ValueError, TypeError, AttributeError):
                ok = False
        if not ok or not isinstance(doc.get("is_query"), bool):
            skips["incomplete"] += 1
            continue
        out[key] = dict(doc, ts=ts, flushed_at=r.flushed_at.replace(tzinfo=timezone.utc),
                        write_seq=r.write_seq, entry_key=key)
    return out, skips


@pytest.fixture(params=["sf0.001", "odd"])
def log_rows(spark, request):
    df = spark.read.parquet(os.path.join(data_root(), request.param, "event_log.parquet"))
    return df, df.collect()


def test_read_event_log_equals_python_twin(log_rows):
    df, rows = log_rows
    want, _ = py_documents(rows)
    got = {r.entry_key: r for r in elog.read_event_log(df).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        w = want[key]
        assert r.ts.replace(tzinfo=timezone.utc) == w["ts"]
        assert (r.src_ip, r.domain, r.protocol, r.record_type, r.is_query) == \
            (w["src_ip"], w["domain"], w["protocol"], w["record_type"], w["is_query"])
        assert r.packet_id == w.get("packet_id") and r.rcode == w.get("rcode")


def test_skip_counts_by_reason(log_rows):
    df, rows = log_rows
    _, skips = py_documents(rows)
    got = {r.reason: r.documents for r in elog.event_log_skips(df).collect()}
    assert got == skips


def test_log_period_stats_equals_python_twin(log_rows):
    df, rows = log_rows
    docs, _ = py_documents(rows)
    got = {r.hours: tuple(r)[1:] for r in log_reports.log_period_stats(df, as_of=AS_OF).collect()}
    for h in (1, 6, 24, 48):
        sel = [d for d in docs.values() if AS_OF - timedelta(hours=h) <= d["flushed_at"] <= AS_OF]
        tcp = sum(d["protocol"] == "TCP" for d in sel)
        pct = 100.0 * tcp / len(sel) if sel else 0.0
        want = (len(sel), len({d["src_ip"] for d in sel}), len({d["domain"] for d in sel}), tcp, len(sel) - tcp)
        assert got[h][:5] == want and abs(got[h][5] - pct) < 1e-9


def test_log_recent_queries_equals_python_twin(log_rows):
    df, rows = log_rows
    docs, _ = py_documents(rows)
    order = sorted(docs.values(), key=lambda d: (d["flushed_at"], d["write_seq"]), reverse=True)[:100]
    got = log_reports.log_recent_queries(df).collect()
    assert [r.entry_key for r in got] == [d["entry_key"] for d in order]
    assert [r.position for r in got] == list(range(1, len(order) + 1))
    assert log_reports.log_recent_queries(df, 0).count() == 0
    with pytest.raises(ValueError):
        log_reports.log_recent_queries(df, -1)


def test_log_period_record_types_sum_to_100(log_rows):
    df, _ = log_rows
    rows = log_reports.log_period_record_types(df, 48, AS_OF).collect()
    if rows:
        assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9


def test_corrupt_and_incomplete_documents(spark):
    # Documents below are made up for the test.
    t = datetime(2025, 12, 30, tzinfo=timezone.utc)
    good = json.dumps({"timestamp": "2025-12-30T10:00:00Z", "src_ip": "10.0.0.1", "dst_ip": "192.0.2.53",
                       "protocol": "UDP", "is_query": True, "is_response": False, "domain": "café.example",
                       "record_type": "A", "extra": 1})
    rows = [(1, "k1", t, "{bad"), (2, "k2", t, None), (3, "k3", t, '{"timestamp": "2025-12-30T10:00:00"}'),
            (4, "k4", t, good), (5, "k5", t, good), (6, "k5", t, '{"cut": ')]
    df = spark.createDataFrame(rows, "write_seq long, entry_key string, flushed_at timestamp, doc string")
    got = elog.read_event_log(df).collect()
    assert [r.entry_key for r in got] == ["k4"] and got[0].domain == "café.example"
    skips = {r.reason: r.documents for r in elog.event_log_skips(df).collect()}
    assert skips == {"missing": 1, "corrupt": 2, "incomplete": 1}


def test_dates_without_a_time_are_utc_midnight(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2025-12-01", "2025-12-01T00:00:00", "2025-12-01T01:00:00+01:00", "2025-12-01 00:00:00Z", "2025-12", "soon"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(elog.parse_timestamp(F.col("t"))))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        found = [r[0] for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [int(datetime(2025, 12, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000] * 4 + [None] * 2


def test_reports_of_a_period_leave_older_documents_out_of_the_scan(spark):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.001", "event_log.parquet"))
    plan = log_reports.log_period_stats(df, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    with_doc = [part for part in plan.split("FileScan")[1:] if "doc:string" in part.split("ReadSchema")[1]]
    assert with_doc and all("GreaterThanOrEqual(flushed_at" in part for part in with_doc)


def test_a_document_replaced_after_the_period_does_not_count(spark):
    # Documents below are made up for the test.
    doc = json.dumps({"timestamp": "2025-12-30T10:00:00Z", "src_ip": "10.0.0.1", "dst_ip": "192.0.2.53", "protocol": "UDP",
                      "is_query": True, "is_response": False, "domain": "a.example", "record_type": "A"})
    hour = timedelta(hours=1)
    rows = [(1, "k1", AS_OF - hour, doc), (2, "k1", AS_OF + hour, doc), (3, "k2", AS_OF - 90 * hour, doc), (4, "k2", AS_OF - hour, doc),
            (5, "k3", None, doc), (6, None, AS_OF, doc)]
    df = spark.createDataFrame(rows, "write_seq long, entry_key string, flushed_at timestamp, doc string")
    assert {r.entry_key for r in elog.valid_documents(df, 48, AS_OF).collect()} == {"k2", None}
    assert [r.entry_key for r in log_reports.log_recent_queries(df, 5).collect()] == ["k1", None, "k2", "k3"]
