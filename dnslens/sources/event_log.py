"""The JSON event log: stored event documents and their write log.

A stored document is one JSON object per event with the keys timestamp
(ISO-8601 text), packet_id, src_ip, dst_ip, protocol, is_query, is_response,
domain, record_type, record_type_code, dns_id, opcode, rcode, queries and
answers. The store's write log (write_seq, entry_key, flushed_at, doc) may
rewrite a key; the latest write wins.
"""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from dnslens.functions.timecols import in_period, utc_day, utc_iso
from dnslens.operators.events import distinct_events, lookback
from dnslens.schemas import EVENT_COLUMNS, EVENT_DOC
from dnslens.sources.store import batch_labels, label_and_summary, partition_folders, partition_values, read_store, write_batch

REQUIRED_FIELDS = ("timestamp", "src_ip", "dst_ip", "protocol", "domain", "record_type",
                   "is_query", "is_response")

LOG_COLUMNS = ["entry_key", "flushed_at"] + EVENT_COLUMNS


def parse_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp; naive text is UTC, 'Z' or an offset is converted."""
    zoned = text.rlike(r"\d[T ]\d{2}.*([Zz]|[+-]\d{2}(:?\d{2})?)$")
    only_date = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.try_to_timestamp(F.when(zoned, text).when(only_date, F.concat(text, F.lit("T00:00:00Z")))
                              .otherwise(F.concat(text, F.lit("Z"))))


def is_one_object(doc: Column) -> Column:
    """Whether the text is one JSON object and nothing else. The JSON functions stop reading after the first value,
    so the text is also read as the only element of an array and as a field that another one follows."""
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    ended = F.get_json_object(F.concat(F.lit('{"d":'), doc, F.lit(',"e":1}')), "$.e") == "1"
    return F.json_object_keys(doc).isNotNull() & F.coalesce(alone & ended, F.lit(False))


def parse_documents(doc: Column) -> tuple[Column, Column]:
    """(parsed struct, status) of document text; status is 'ok', 'missing',
    'corrupt' (not one JSON object) or 'incomplete' (a required field is
    absent or null, or the timestamp does not parse)."""
    parsed = F.from_json(doc, EVENT_DOC)
    ts = parse_timestamp(parsed["timestamp"])
    complete = ts.isNotNull()
    for f in REQUIRED_FIELDS:
        complete = complete & parsed[f].isNotNull()
    status = (F.when(doc.isNull(), F.lit("missing"))
              .when(~is_one_object(doc), F.lit("corrupt"))
              .when(~complete, F.lit("incomplete"))
              .otherwise(F.lit("ok")))
    return parsed, status


def _doc_fields(parsed: Column, columns=EVENT_COLUMNS) -> list[Column]:
    return [(parse_timestamp(parsed["timestamp"]) if c == "ts" else parsed[c]).alias(c) for c in columns]


def current_documents(log: DataFrame, hours: float | None = None, as_of=None) -> DataFrame:
    """The latest write of each entry_key → write_seq, entry_key, flushed_at, doc; with ``hours``, those flushed in that
    period.

    A max over a struct led by write_seq keeps the whole latest row in one
    aggregate, with partial aggregation before the shuffle on entry_key. Documents flushed outside the period are
    neither read nor shuffled: of their writes, the position alone tells whether a newer one replaces a document.
    """
    if hours is not None:
        outside = ~F.coalesce(in_period(F.col("flushed_at"), hours, as_of), F.lit(False))
        keys = ["entry_key", "write_seq", "flushed_at"]
        log = (lookback(log, hours, as_of, "flushed_at").select(*keys, "doc")
               .union(log.filter(outside).select(*keys, F.lit(None).cast("string").alias("doc"))))
    latest = log.groupBy("entry_key").agg(
        F.max(F.struct("write_seq", "flushed_at", "doc")).alias("w"))
    return lookback(latest.select("w.write_seq", "entry_key", "w.flushed_at", "w.doc"), hours, as_of, "flushed_at")


def _checked(log: DataFrame, hours: float | None = None, as_of=None) -> DataFrame:
    cur = current_documents(log, hours, as_of)
    parsed, status = parse_documents(F.col("doc"))
    return cur.select("write_seq", "entry_key", "flushed_at", parsed.alias("p"), status.alias("status"))


def valid_documents(log: DataFrame, hours: float | None = None, as_of=None) -> DataFrame:
    """Valid current documents (of a period of flush time, if given) as typed events, with write_seq kept for ordering."""
    checked = _checked(log, hours, as_of).filter(F.col("status") == "ok")
    return checked.select("write_seq", "entry_key", "flushed_at", *_doc_fields(F.col("p")))


def read_event_log(log: DataFrame) -> DataFrame:
    """One typed event per valid current document: entry_key, flushed_at and
    the event fields (absent optional fields null)."""
    return valid_documents(log).select(*LOG_COLUMNS)


def event_log_skips(log: DataFrame) -> DataFrame:
    """Current documents skipped, by reason: missing, corrupt, incomplete (always three rows)."""
    agg = _checked(log).agg(*[F.count_if(F.col("status") == r).alias(r)
                              for r in ("missing", "corrupt", "incomplete")])
    return agg.selectExpr("stack(3, 'missing', missing, 'corrupt', corrupt, "
                          "'incomplete', incomplete) AS (reason, documents)")


def to_documents(ev: DataFrame) -> DataFrame:
    """Events as JSON document text (every field, nulls explicit) plus their UTC day."""
    fields = [utc_iso(F.col("ts")).alias("timestamp")] + [F.col(c) for c in EVENT_COLUMNS if c != "ts"]
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return ev.select("packet_id", utc_day(F.col("ts")).alias("day"), doc.alias("doc"))


_ID_ROWS = "packet_id long, day date, batch string"


def ids_path(path: str) -> str:
    """Where a log keeps the packet_id and day of its documents by write: a folder beside its own."""
    return f"{path.rstrip('/')}-ids"


def _stored_ids(spark: SparkSession, path: str, label: str, days: list[date], first_id: int | None, last_id: int | None) -> DataFrame:
    """The packet_ids in a range that other writes have stored in the given days.

    They come from the table of ids, whose statistics skip writes of other ranges. Only the documents of a write that
    has no ids there, as when it ended halfway, are read themselves.
    """
    touched = {str(day) for day in days}
    folders = ([unquote(part.partition("=")[2]) for part in folder.split("/")[-2:]] for folder in partition_folders(spark, path))
    stored = {f"{day}/{batch}" for day, batch in folders if day in touched and batch != label}
    listed = {unquote(batch) for batch in batch_labels(spark, ids_path(path))}
    folder = F.concat_ws("/", F.col("day").cast("string"), F.col("batch"))
    ids = read_store(spark, ids_path(path), _ID_ROWS).filter(
        F.col("packet_id").between(first_id, last_id) & folder.isin(sorted(stored))).select("packet_id")
    unlisted = sorted(f for f in stored if f.partition("/")[2] not in listed)
    if unlisted:
        raw = spark.read.schema("value string, day date, batch string").text(path).filter(folder.isin(unlisted))
        # packet_id is the second key of every written document, so a path lookup stops reading early.
        ids = ids.union(raw.select(F.get_json_object("value", "$.packet_id").cast("long")))
    return ids


def write_event_log(ev: DataFrame, path: str, batch: str | None = None) -> None:
    """Append events to the day-partitioned JSON Lines log, one document per packet_id.

    Events already stored in the days the input touches are skipped, and a
    rewrite under the same batch label replaces that batch, so writing the
    same input again changes nothing. The ids of the documents are stored
    after them, so that later writes need not read the documents.
    """
    spark = ev.sparkSession
    src = ev.select(*EVENT_COLUMNS)
    label, summary = label_and_summary(src, batch, F.collect_set(utc_day(F.col("ts"))).alias("days"),
                                       F.min("packet_id").alias("first_id"), F.max("packet_id").alias("last_id"))
    days = sorted(summary["days"])
    if not days:
        return
    docs = to_documents(distinct_events(src))
    ids = src.select("packet_id", utc_day(F.col("ts")).alias("day")).filter("packet_id IS NOT NULL").distinct()
    if partition_values(spark, path, "day"):
        seen = _stored_ids(spark, path, label, days, summary["first_id"], summary["last_id"])
        docs, ids = docs.join(seen, "packet_id", "left_anti"), ids.join(seen, "packet_id", "left_anti")
    write_batch(docs.select("doc", "day"), path, ["day"], label, "text")
    write_batch(ids, ids_path(path), [], label, "parquet")


def read_event_log_store(spark: SparkSession, path: str, with_batch: bool = False, columns=EVENT_COLUMNS) -> DataFrame:
    """Typed events from a log written by write_event_log, plus day; no rows when nothing is stored.

    Documents are parsed in a step of their own: Spark would otherwise parse the text again for every field taken from it.
    Spark can't tell this step which fields are used, so a caller that needs few ``columns`` names them.
    """
    lines = "value string, day date, batch string"
    stored = partition_values(spark, path, "day")
    raw = spark.read.schema(lines).text(path) if stored else spark.createDataFrame([], lines)
    fields = T.StructType([EVENT_DOC["timestamp" if c == "ts" else c] for c in columns])
    parsed = raw.select(F.from_json("value", fields).alias("p"), "day", "batch")
    return parsed.select(*_doc_fields(F.col("p"), columns), "day", *(["batch"] if with_batch else []))
