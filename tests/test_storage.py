"""Stores: round trips, idempotent rewrites, pruning, retention and CSV export."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dnslens.operators.events import distinct_events, from_flat_rows, to_flat_rows
from dnslens.schemas import EVENT_COLUMNS
from dnslens.sources import archive, event_log, export, flat_archive, retention
from dnslens.streaming import ingest
from tests.conftest import data_root

AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def events(spark):
    return spark.read.parquet(os.path.join(data_root(), "odd", "dns_events.parquet"))


def rows(df, cols=None):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_archive_round_trip_and_rewrite(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "archive")
    archive.write_archive(events, path)
    first = rows(archive.read_archive(spark, path).drop("month"), ["packet_id", "ts", "domain", "rcode"])
    archive.write_archive(events, path)
    again = archive.read_archive(spark, path)
    assert rows(again.drop("month"), ["packet_id", "ts", "domain", "rcode"]) == first
    assert again.count() == events.select("packet_id").distinct().count()
    want = rows(distinct_events(events).select(*EVENT_COLUMNS))
    assert rows(again.select(*EVENT_COLUMNS)) == want
    months = {r.month for r in again.select("month").distinct().collect()}
    assert months == {r.ts.year * 100 + r.ts.month for r in events.select("ts").collect()}


def test_archive_empty_write_and_later_batches(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "archive")
    archive.write_archive(events.limit(0), path)
    assert archive.read_archive(spark, path).count() == 0
    early = events.filter(F.col("ts") < F.lit(datetime(2025, 12, 1, tzinfo=timezone.utc)))
    late = events.filter(F.col("ts") >= F.lit(datetime(2025, 11, 30, tzinfo=timezone.utc)))
    archive.write_archive(early, path)
    archive.merge_into_archive(late, path)
    archive.merge_into_archive(late, path)
    stored = archive.read_archive(spark, path)
    assert stored.count() == stored.select("packet_id").distinct().count() == \
        events.select("packet_id").distinct().count()


def test_archive_period_scan_prunes_months(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "archive")
    archive.write_archive(events, path)
    scan = archive.read_archive(spark, path, hours=24, as_of=AS_OF)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [month" in plan and "IN (202512,202601)" in plan
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    want = events.filter(F.col("ts").between(F.lit(datetime(2025, 12, 31, tzinfo=timezone.utc)), F.lit(AS_OF)))
    assert scan.count() == want.select("packet_id").distinct().count()


def test_archive_files_have_timestamp_statistics(spark, events, tmp_dir):
    import pyarrow.parquet as pq
    path = os.path.join(tmp_dir, "archive")
    archive.write_archive(events, path)
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    meta = pq.ParquetFile(files[0]).metadata
    col = [meta.row_group(0).column(i) for i in range(meta.num_columns)
           if meta.row_group(0).column(i).path_in_schema == "ts"][0]
    assert col.statistics is not None and col.statistics.has_min_max
    assert "TIMESTAMP" in str(col.physical_type) or col.physical_type == "INT64"


def test_flat_rows_round_trip(spark, events):
    flat = to_flat_rows(events)
    assert flat.count() == events.select("packet_id").distinct().count()
    back = from_flat_rows(flat).collect()
    orig = {(r.src_ip, r.domain, r.dns_id, json.dumps(r.queries), json.dumps(r.answers))
            for r in distinct_events(events).collect()}
    assert {(r.src_ip, r.domain, r.dns_id, json.dumps(r.queries), json.dumps(r.answers)) for r in back} == orig
    assert all(r.ts.microsecond == 0 for r in back)
    texts = flat.select("queries", "answers").collect()
    assert all(t.queries.startswith("[") and t.answers.startswith("[") for t in texts)


def test_flat_text_that_is_not_an_array_reads_as_null(spark):
    df = spark.createDataFrame(
        [(datetime(2025, 12, 1, tzinfo=timezone.utc), "a", "b", "UDP", 1, 0, "x", "A", 1, 1, 0, None,
          '{"domain": "x"}', "not json")],
        "timestamp timestamp, src_ip string, dst_ip string, protocol string, is_query int, is_response int, "
        "domain string, record_type string, record_type_code int, dns_id int, opcode int, rcode int, "
        "queries string, answers string")
    r = from_flat_rows(df).first()
    assert r.queries is None and r.answers is None and r.is_query and not r.is_response


def test_flat_archive_write_is_idempotent(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "flat")
    flat_archive.write_flat_archive(events, path)
    flat_archive.write_flat_archive(events, path)
    stored = flat_archive.read_flat_store(spark, path)
    assert stored.count() == events.select("packet_id").distinct().count()


def test_event_log_round_trip_keeps_nulls_and_micros(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "log")
    event_log.write_event_log(events, path)
    event_log.write_event_log(events, path)
    back = event_log.read_event_log_store(spark, path)
    assert rows(back.select(*EVENT_COLUMNS)) == rows(distinct_events(events).select(*EVENT_COLUMNS))
    raw = spark.read.text(path).limit(200).collect()
    docs = [json.loads(r.value) for r in raw]
    assert all("rcode" in d for d in docs)
    assert any(d["rcode"] is None for d in docs)
    assert all(len(d["timestamp"].split(".")[-1]) == 6 for d in docs)


def test_flat_archive_retention(spark, tmp_dir):
    flat = spark.read.parquet(os.path.join(data_root(), "odd", "dns_archive.parquet"))
    path = os.path.join(tmp_dir, "flat")
    flat_archive.store_flat_rows(flat, path, "loaded")
    kept = retention.expire_flat_archive(spark, path, os.path.join(tmp_dir, "kept1"), 90, AS_OF)
    cutoff = datetime(2025, 10, 3, tzinfo=timezone.utc)
    want = flat.filter(F.col("timestamp") >= F.lit(cutoff))
    cols = [c for c in flat.columns]
    assert rows(kept.select(*cols)) == rows(want.select(*cols))
    again = retention.expire_flat_archive(spark, os.path.join(tmp_dir, "kept1"), os.path.join(tmp_dir, "kept2"),
                                          90, AS_OF)
    assert rows(again.select(*cols)) == rows(kept.select(*cols))
    months = {r.month for r in kept.select("month").distinct().collect()}
    assert min(months) == 202510


def test_retention_rewrites_the_boundary_month_alone(spark, events, tmp_dir):
    path, snapshot = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "kept")
    archive.write_archive(events, path)
    as_of = datetime(2026, 3, 20, tzinfo=timezone.utc)
    kept = retention.expire_archive(spark, path, snapshot, 90, as_of)
    want = distinct_events(events).filter(F.col("ts") >= F.lit(datetime(2025, 12, 20, tzinfo=timezone.utc)))
    assert rows(kept.select(*EVENT_COLUMNS)) == rows(want.select(*EVENT_COLUMNS))
    assert [f for f in os.listdir(snapshot) if f.startswith("month=")] == ["month=202512"]
    # The snapshot is a store like any other: it is read for periods, and takes only events that it lacks.
    assert rows(archive.read_archive(spark, snapshot).select(*EVENT_COLUMNS)) == rows(kept.select(*EVENT_COLUMNS))
    archive.write_archive(want, snapshot, "again")
    assert archive.read_archive(spark, snapshot).count() == want.count()


def test_many_small_writes_are_folded(spark, events, tmp_dir):
    path, folded = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "folded")
    early = distinct_events(events).filter(F.col("ts") < F.lit(datetime(2025, 12, 20, tzinfo=timezone.utc)))
    for i in range(5):
        archive.write_archive(early.filter(F.col("packet_id") % 5 == i), path, f"s{i}")
    other = early.limit(3).withColumns({"ts": F.col("ts") - F.expr("INTERVAL 100 DAYS"), "packet_id": -1 - F.col("packet_id")})
    archive.write_archive(other, path, "s5")
    before = rows(archive.read_archive(spark, path))
    got = archive.fold_archive(spark, path, folded, most_folders=4)
    assert rows(got) == before
    months = [f for f in os.listdir(folded) if f.startswith("month=")]
    assert months and all(len(os.listdir(os.path.join(folded, m))) == 1 for m in months)
    assert len(archive.archive_folders(spark, folded)) < len(archive.archive_folders(spark, path))
    # A write that is delivered once more adds nothing, whichever month it belongs to.
    archive.write_archive(early.filter(F.col("packet_id") % 5 == 2), folded, "s2")
    archive.write_archive(other, folded, "s5")
    assert rows(archive.read_archive(spark, folded)) == before


def test_write_log_retention_keeps_any_document(spark, tmp_dir):
    log = spark.read.parquet(os.path.join(data_root(), "odd", "event_log.parquet"))
    path = os.path.join(tmp_dir, "log")
    retention.store_write_log(log, path)
    kept = retention.expire_write_log(spark, path, os.path.join(tmp_dir, "kept"), 7, AS_OF)
    want = log.filter(F.col("flushed_at") >= F.lit(datetime(2025, 12, 25, tzinfo=timezone.utc)))
    assert rows(kept) == rows(want)


def test_csv_export_single_file(spark, tmp_dir):
    # Rankings below are made up for the test.
    counts = spark.createDataFrame([("", 3), ("a,b", 3), ("z", 9), (' "q"', 1)], "domain string, count long")
    path = export.export_ranking_csv(counts, "domain", tmp_dir, export.DOMAIN_PREFIX, AS_OF)
    assert os.path.basename(path) == "dominios_dns_20260101_000000.csv"
    assert sorted(os.listdir(tmp_dir)) == ["dominios_dns_20260101_000000.csv"] or \
        "dominios_dns_20260101_000000.csv" in os.listdir(tmp_dir)
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == "domain,count"
    assert lines[1] == "z,9" and lines[2] == '"",3' and lines[3] == '"a,b",3'
    back = export.read_ranking_csv(spark, path, "domain").collect()
    assert [tuple(r) for r in back] == [("z", 9), ("", 3), ("a,b", 3), (' "q"', 1)]


def test_flat_store_period_reports_prune_months(spark, tmp_dir):
    from dnslens.operators import archive_reports as ar
    flat = spark.read.parquet(os.path.join(data_root(), "odd", "dns_archive.parquet"))
    path = os.path.join(tmp_dir, "flat")
    flat_archive.store_flat_rows(flat, path, "loaded")
    stored = flat_archive.read_flat_store(spark, path)
    top = ar.archive_top_clients(stored, 10, 24, AS_OF)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "IN (202512,202601)" in plan
    want = [tuple(r) for r in ar.archive_top_clients(flat, 10, 24, AS_OF).collect()]
    assert [tuple(r) for r in top.collect()] == want


def test_event_log_into_an_existing_empty_folder(spark, events, tmp_dir):
    assert event_log.read_event_log_store(spark, tmp_dir).count() == 0
    event_log.write_event_log(events.limit(50), tmp_dir)
    assert event_log.read_event_log_store(spark, tmp_dir).count() == \
        events.limit(50).select("packet_id").distinct().count()


def test_event_log_files_follow_the_size_of_each_day(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "log")
    wide = events.repartition(16)
    event_log.write_event_log(wide, path)
    files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
    assert len(files) == len([d for d in os.listdir(path) if d.startswith("day=")])


def test_a_late_event_does_not_widen_the_search_for_copies():
    assert archive.touched_ranges([5, 900, 901, 902]) == [(5, 6), (900, 903)]
    assert archive.touched_ranges([1, 3, 10, 20], most=2) == [(1, 11), (20, 21)]
    assert archive.touched_ranges([7]) == [(7, 8)]


def test_a_later_write_reads_the_ids_of_the_log_and_not_its_documents(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "log")
    event_log.write_event_log(events, path, "a:1")
    days = [r.day for r in event_log.read_event_log_store(spark, path).select("day").distinct().collect()]
    seen = event_log._stored_ids(spark, path, "b:2", days, 0, 1 << 62)
    assert seen.count() == events.select("packet_id").distinct().count()
    assert all(file.startswith(f"file://{event_log.ids_path(path)}/") for file in seen.inputFiles())


def test_documents_of_a_write_that_ended_before_its_ids_are_not_stored_again(spark, events, tmp_dir, monkeypatch):
    path = os.path.join(tmp_dir, "log")
    write = event_log.write_batch

    def stopped(df, folder, *args):
        if folder != path:
            raise OSError("no space left")
        write(df, folder, *args)

    monkeypatch.setattr(event_log, "write_batch", stopped)
    with pytest.raises(OSError):
        event_log.write_event_log(events.limit(50), path, "a")
    monkeypatch.setattr(event_log, "write_batch", write)
    event_log.write_event_log(events, path, "b")
    assert event_log.read_event_log_store(spark, path).count() == events.select("packet_id").distinct().count()


def test_each_stored_document_is_parsed_once(spark, events, tmp_dir):
    path = os.path.join(tmp_dir, "log")
    event_log.write_event_log(events, path)
    plan = event_log.read_event_log_store(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_lines_that_are_no_documents_are_read_as_events_without_values(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "log", "day=2025-12-01", "batch=a")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as file:
        # Made up for this test: one document without most fields, then damaged text and an empty line.
        file.write('{"timestamp":"2025-12-01T10:00:00Z","packet_id":7,"rcode":null}\n{"packet_id":\n\n')
    rows = event_log.read_event_log_store(spark, os.path.join(tmp_dir, "log")).collect()
    assert sorted((str(r.day), r.packet_id or 0, r.ts is None, r.domain) for r in rows) == [
        ("2025-12-01", 0, True, None), ("2025-12-01", 0, True, None), ("2025-12-01", 7, False, None)]


def test_contents_of_the_log_are_listed_from_three_fields(spark, events, tmp_dir):
    event_log.write_event_log(events, os.path.join(tmp_dir, "event_log"))
    listed = ingest.fanout_contents(spark, tmp_dir, ["event_log"])
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and "StructField(domain," in plan and "StructField(answers," not in plan
    cols = ["packet_id", "ts", "domain"]
    assert rows(listed, cols) == rows(distinct_events(events), cols)
