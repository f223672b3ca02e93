"""Event-level operators: re-delivery removal, lookback and the flat layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dnslens.functions.timecols import in_period
from dnslens.schemas import ANSWERS, EVENT_COLUMNS, QUERIES


def distinct_events(ev: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per packet_id, keeping ``cols`` (default: every column).

    Rows that share a packet_id are re-deliveries with equal values, so
    de-duplicating (packet_id, cols) as whole rows is the same as keeping one
    row per packet_id. Planned as a hash aggregate keyed by those columns:
    partial aggregation on each map task, then one shuffle whose hash includes
    packet_id, so hot domains or clients do not skew it. (Keeping the first
    row per packet_id instead would need a sort-based aggregate.)
    """
    keep = list(ev.columns) if cols is None else ["packet_id"] + [c for c in cols if c != "packet_id"]
    return ev.select(*keep).distinct()


def lookback(ev: DataFrame, hours: float | None = 24, as_of=None, ts_col: str = "ts") -> DataFrame:
    """Rows with as_of - hours <= ts <= as_of, unchanged; hours=None keeps every row.

    The bounds are literals, so the filter reaches the Parquet scan as a
    pushed predicate and row groups outside the period are skipped.
    """
    if hours is None:
        return ev
    if hours < 0:
        raise ValueError("hours must not be negative")
    return ev.filter(in_period(F.col(ts_col), hours, as_of))


def events_in_period(ev: DataFrame, hours: float | None = None, as_of=None,
                     cols: list[str] | None = None) -> DataFrame:
    """The distinct events of a period: lookback first (pushed down), then
    re-delivery removal over the columns a report needs."""
    return distinct_events(lookback(ev, hours, as_of), cols)


def _whole_second(ts):
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1_000_000)))


def to_flat_rows(ev: DataFrame, dedupe: bool = True) -> DataFrame:
    """The fourteen-column flat layout: whole-second UTC time, 0/1 flags,
    missing codes as 0, question and answer arrays as JSON array text."""
    src = distinct_events(ev.select(*EVENT_COLUMNS)) if dedupe else ev
    return src.select(
        _whole_second(F.col("ts")).alias("timestamp"),
        "src_ip", "dst_ip", "protocol",
        F.col("is_query").cast("int").alias("is_query"),
        F.col("is_response").cast("int").alias("is_response"),
        "domain", "record_type",
        F.coalesce(F.col("record_type_code"), F.lit(0)).alias("record_type_code"),
        F.coalesce(F.col("dns_id"), F.lit(0)).alias("dns_id"),
        F.coalesce(F.col("opcode"), F.lit(0)).alias("opcode"),
        "rcode",
        F.to_json(F.coalesce(F.col("queries"), F.array().cast(QUERIES))).alias("queries"),
        F.to_json(F.coalesce(F.col("answers"), F.array().cast(ANSWERS))).alias("answers"),
    )


def _json_array(text, schema):
    # Only text that is a JSON array parses; a lone object is not wrapped.
    return F.when(F.ltrim(text).startswith("["), F.from_json(text, schema))


def from_flat_rows(flat: DataFrame) -> DataFrame:
    """Flat archive rows back to typed events (without packet_id), one per row."""
    return flat.select(
        F.col("timestamp").alias("ts"), "src_ip", "dst_ip", "protocol",
        (F.col("is_query") == 1).alias("is_query"),
        (F.col("is_response") == 1).alias("is_response"),
        "domain", "record_type", "record_type_code", "dns_id", "opcode", "rcode",
        _json_array(F.col("queries"), QUERIES).alias("queries"),
        _json_array(F.col("answers"), ANSWERS).alias("answers"),
    )
