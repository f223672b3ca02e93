"""Report rules on small built rows: period bounds, ties, limits and the laws between reports."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dnslens.operators import events, reports
from dnslens.schemas import EVENTS
from tests.conftest import data_root

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def event(pid, ts, ip="10.0.0.1", dom="a.example", proto="UDP"):
    return (pid, ts, ip, "192.0.2.53", proto, True, False, dom, "A", 1, 1, 0, None, [(dom, "A", 1)], [])


def test_period_bounds_are_inclusive(spark):
    df = spark.createDataFrame([
        event(1, AS_OF - timedelta(hours=24)),
        event(2, AS_OF - timedelta(hours=24, microseconds=1)),
        event(3, AS_OF),
        event(4, AS_OF + timedelta(microseconds=1)),
    ], EVENTS)
    assert sorted(r.packet_id for r in events.lookback(df, 24, AS_OF).collect()) == [1, 3]
    assert reports.client_counts(df, 24, AS_OF).first()["count"] == 2
    assert reports.client_counts(df).first()["count"] == 4


def test_ties_at_the_cut_are_settled_by_key(spark):
    df = spark.createDataFrame(
        [event(i, AS_OF, ip=ip) for i, ip in enumerate(["10.0.0.9", "10.0.0.10", "10.0.0.2", "10.0.0.2"])],
        EVENTS)
    top = [tuple(r) for r in reports.top_clients(df, 2).collect()]
    assert top == [("10.0.0.2", 2), ("10.0.0.10", 1)]
    ranked = [tuple(r) for r in reports.ranked_clients(df).orderBy("rank").collect()]
    assert ranked == [(1, "10.0.0.2", 2), (2, "10.0.0.10", 1), (3, "10.0.0.9", 1)]


def test_case_and_root_are_distinct_domains(spark):
    df = spark.createDataFrame([event(1, AS_OF, dom="WWW.example"), event(2, AS_OF, dom="www.example"),
                                event(3, AS_OF, dom=""), event(3, AS_OF, dom="")], EVENTS)
    got = {r.domain: r["count"] for r in reports.domain_counts(df).collect()}
    assert got == {"WWW.example": 1, "www.example": 1, "": 1}
    assert reports.unique_domains(df).first()[0] == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_laws_between_reports(spark, folder):
    ev = spark.read.parquet(os.path.join(data_root(), folder, "dns_events.parquet"))
    n = ev.select("packet_id").distinct().count()
    for df in (reports.client_counts(ev), reports.domain_counts(ev), reports.record_type_stats(ev),
               reports.protocol_stats(ev)):
        assert df.agg(F.sum("count")).first()[0] == n
    assert reports.unique_clients(ev).first()[0] == reports.client_counts(ev).count()
    ranked = [(r.ip, r["count"]) for r in reports.ranked_clients(ev).orderBy("rank").limit(10).collect()]
    assert ranked == [tuple(r) for r in reports.top_clients(ev, 10).collect()]
    periods = reports.period_stats(ev, as_of=AS_OF).orderBy("hours").collect()
    for a, b in zip(periods, periods[1:]):
        assert all(x <= y for x, y in zip(tuple(a)[1:6], tuple(b)[1:6]))
    split = reports.protocol_split(ev).collect()
    assert abs(sum(r.pct for r in split) - 100.0) < 1e-9


def test_results_do_not_depend_on_partitioning(spark):
    ev = spark.read.parquet(os.path.join(data_root(), "odd", "dns_events.parquet"))
    a = sorted(map(tuple, reports.ranked_domains(ev).collect()))
    b = sorted(map(tuple, reports.ranked_domains(ev.repartition(13)).collect()))
    assert a == b


def test_heavy_copies_and_a_hot_key_count_once(spark):
    # Rows below are made up for the test: one event delivered 1000 times, a hot domain, a TCP event.
    rows = [event(1, AS_OF, ip="10.0.0.1", dom="hot.example")] * 1000
    rows += [event(i, AS_OF - timedelta(minutes=i), ip=f"10.0.0.{i % 3}", dom="hot.example") for i in range(2, 40)]
    rows += [event(99, AS_OF, ip="10.0.0.7", dom="other.example", proto="TCP")]
    df = spark.createDataFrame(rows, EVENTS).repartition(9)
    o = reports.overview(df).first()
    assert (o.unique_clients, o.unique_domains, o.total_queries) == (4, 2, 40)
    assert abs(o.tcp_pct - 100.0 / 40) < 1e-9
    assert tuple(reports.client_summary(df).first())[:2] == (4, 40)
    assert {r.domain: r["count"] for r in reports.domain_counts(df).collect()} == \
        {"hot.example": 39, "other.example": 1}
    periods = {r.hours: r.total_queries for r in reports.period_stats(df, as_of=AS_OF).collect()}
    assert periods == {1: 40, 6: 40, 24: 40, 48: 40}
    assert [tuple(r) for r in reports.top_domains(df, 1).collect()] == [("hot.example", 39)]
