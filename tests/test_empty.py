"""Every report on empty input: zeros where a row is promised, no rows otherwise."""

from datetime import datetime, timezone

import pytest

from dnslens.operators import counters, rate, recent, reports
from dnslens.schemas import EVENTS

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], EVENTS)


def test_one_row_reports_are_zero(empty):
    assert tuple(reports.overview(empty).first()) == (0, 0, 0, 0.0)
    assert tuple(reports.client_summary(empty).first()) == (0, 0, 0.0)
    assert tuple(reports.domain_summary(empty).first()) == (0, 0, 0.0)
    assert tuple(reports.unique_clients(empty).first()) == (0,)
    assert tuple(reports.unique_domains(empty).first()) == (0,)
    assert tuple(counters.live_overview(empty, "30 days", AS_OF).first()) == (0, 0, 0, 0.0)
    diag = counters.dataset_diagnostics(empty, AS_OF).first()
    assert diag.total_keys == 0 and diag.has_data is False


def test_list_reports_are_empty(empty):
    for df in (reports.protocol_split(empty), reports.top_clients(empty), reports.top_domains(empty),
               reports.ranked_clients(empty), reports.ranked_domains(empty), reports.record_type_stats(empty),
               reports.period_record_types(empty, 24, AS_OF), reports.distinct_members(empty),
               recent.recent_queries(empty), recent.recent_report(empty), rate.traffic_rate(empty),
               counters.expiring_counts(empty, "30 days", AS_OF)):
        assert df.count() == 0


def test_periods_are_zero_filled(empty):
    rows = reports.period_stats(empty, as_of=AS_OF).collect()
    assert [r.hours for r in rows] == [1, 6, 24, 48]
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0, 0.0) for r in rows)


def test_newest_events_pass_over_heavy_copies(spark):
    from datetime import timedelta
    from dnslens.operators.recent import newest_events
    # Rows below are made up for the test: one event repeated many times at the newest instant.
    base = datetime(2025, 12, 1, tzinfo=timezone.utc)
    rows = [(999, base + timedelta(days=1), "10.0.0.9", "192.0.2.53", "UDP", True, False, "hot.example", "A", 1,
             1, 0, None, [("hot.example", "A", 1)], [])] * 500
    rows += [(i, base + timedelta(minutes=i), "10.0.0.1", "192.0.2.53", "UDP", True, False, f"d{i}.example", "A",
              1, 1, 0, None, [(f"d{i}.example", "A", 1)], []) for i in range(30)]
    df = spark.createDataFrame(rows, EVENTS).repartition(7)
    got = [r.packet_id for r in newest_events(df, 10).collect()]
    assert got == [999] + list(range(29, 20, -1))
    assert [r.packet_id for r in newest_events(df, 100).collect()] == [999] + list(range(29, -1, -1))
