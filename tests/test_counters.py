"""Live counters, membership sets and diagnostics, on small built rows and a Python twin."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from dnslens.operators import counters
from dnslens.schemas import EVENTS
from tests.conftest import data_root

D0 = datetime(2025, 9, 1, tzinfo=timezone.utc)


def ev(spark, rows):
    """rows of (packet_id, day offset or datetime, src_ip, domain)."""
    out = []
    for pid, t, ip, dom in rows:
        ts = t if isinstance(t, datetime) else D0 + timedelta(days=t)
        out.append((pid, ts, ip, "192.0.2.53", "UDP", True, False, dom, "A", 1, 1, 0, None,
                    [(dom, "A", 1)], []))
    return spark.createDataFrame(out, EVENTS)


def live(df, ttl="30 days", as_of=None):
    return {(r.dimension, r.key): r["count"] for r in counters.expiring_counts(df, ttl, as_of).collect()}


def test_counter_lives(spark):
    a = ev(spark, [(1, 0, "10.0.0.1", "x"), (2, 29, "10.0.0.1", "x"), (3, 58, "10.0.0.1", "x")])
    assert live(a, as_of=D0 + timedelta(days=58))[("client", "10.0.0.1")] == 3
    b = ev(spark, [(1, 0, "10.0.0.2", "y"), (2, 31, "10.0.0.2", "y")])
    assert live(b, as_of=D0 + timedelta(days=31))[("client", "10.0.0.2")] == 1
    exact = ev(spark, [(1, 0, "10.0.0.3", "z"), (2, 30, "10.0.0.3", "z")])
    assert live(exact, as_of=D0 + timedelta(days=30))[("client", "10.0.0.3")] == 2
    assert ("client", "10.0.0.3") not in live(exact, as_of=D0 + timedelta(days=60, seconds=1))


def test_repeated_rows_count_once(spark):
    df = ev(spark, [(1, 0, "10.0.0.1", "x"), (1, 0, "10.0.0.1", "x"), (2, 1, "10.0.0.1", "x")])
    assert live(df, as_of=D0 + timedelta(days=2))[("domain", "x")] == 2


def test_sets_outlive_counters(spark):
    df = ev(spark, [(1, 0, "10.0.0.1", "a"), (2, 20, "10.0.0.2", "b"), (3, 40, "10.0.0.2", "b")])
    at = D0 + timedelta(days=40)
    assert [k for k in live(df, as_of=at) if k[0] == "client"] == [("client", "10.0.0.2")]
    u = counters.current_uniques(df, "30 days", at).first()
    assert (u.unique_clients, u.unique_domains) == (2, 2)
    diag = counters.dataset_diagnostics(df, at).first()
    assert (diag.client_keys, diag.unique_clients, diag.recent_events) == (1, 2, 1)
    assert diag.total_keys == 1 + 1 + 1 + 1 + 1 + 3 and diag.has_data
    gone = counters.dataset_diagnostics(df, at + timedelta(days=90)).first()
    assert gone.total_keys == 0 and not gone.has_data
    with pytest.raises(counters.NoDataError):
        counters.require_data(counters.dataset_diagnostics(df, at + timedelta(days=90)))


def test_a_gap_starts_a_new_generation(spark):
    df = ev(spark, [(1, 0, "10.0.0.1", "a"), (2, 45, "10.0.0.2", "b"), (3, 50, "10.0.0.3", "b")])
    u = counters.current_uniques(df, "30 days", D0 + timedelta(days=50)).first()
    assert (u.unique_clients, u.unique_domains) == (2, 1)


def py_live(rows, ttl, as_of):
    by_key = {}
    for r in rows:
        for dim, key in (("client", r.src_ip), ("domain", r.domain), ("type", r.record_type),
                         ("protocol", r.protocol)):
            by_key.setdefault((dim, key), []).append(r.ts)
    out = {}
    for k, times in by_key.items():
        times.sort()
        count, last = 0, None
        for t in times:
            count = 1 if last is None or t - last > ttl else count + 1
            last = t
        if last >= as_of - ttl:
            out[k] = (count, last)
    return out


@pytest.mark.parametrize("hours", [12, 24 * 30])
def test_expiring_counts_equal_python_twin(spark, hours):
    src = spark.read.parquet(os.path.join(data_root(), "odd", "dns_events.parquet"))
    as_of = datetime(2026, 1, 1, tzinfo=timezone.utc)
    seen, rows = set(), []
    for r in src.collect():
        if r.packet_id not in seen and r.ts.replace(tzinfo=timezone.utc) <= as_of:
            seen.add(r.packet_id)
            rows.append(r)
    ttl = timedelta(hours=hours)
    want = py_live(rows, ttl, as_of.replace(tzinfo=None))
    got = {(r.dimension, r.key): (r["count"], r.last_seen) for r in
           counters.expiring_counts(src, ttl, as_of).collect()}
    assert got == want
