"""Live counters of the running store, recomputed exactly from events.

A counter of a key is a lifetime count that restarts after the key has been
idle for longer than the time to live (ttl); it is live while its latest
event is at most ttl before ``as_of``. The two membership sets (clients and
domains) expire only as a whole, after the entire stream has been idle for
longer than ttl.

Skew-safe plan: events are first reduced to one row per (dimension, key,
ttl-wide time bucket) with min, max and count. Two events in one bucket are
less than ttl apart, so a new life can only begin at a bucket boundary, and
the per-key windows that find it see at most span/ttl rows per key no matter
how many events a hot key has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from dnslens.functions.durations import to_micros, to_timedelta
from dnslens.functions.timecols import as_timestamp, from_collected, micros_bucket, pct
from dnslens.operators.events import distinct_events
from dnslens.operators.reports import DIMENSIONS, top_by

DEFAULT_TTL = timedelta(days=30)


def dimension_rows(ev: DataFrame, dimensions=tuple(DIMENSIONS)) -> DataFrame:
    """One row per event and dimension → dimension, key, ts."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(DIMENSIONS[d][0]).alias("key"))
                      for d in dimensions])
    return ev.select("ts", F.explode(pairs).alias("d")).select("d.dimension", "d.key", "ts")


def life_buckets(rows: DataFrame, ttl_us: int) -> DataFrame:
    """dimension, key, ts rows reduced to one row per key and ttl-wide time bucket → dimension, key, bucket,
    first_seen, last_seen, count."""
    return rows.groupBy("dimension", "key", micros_bucket(F.col("ts"), ttl_us).alias("bucket")).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("count"))


def current_lives(buckets: DataFrame, ttl_us: Column) -> DataFrame:
    """Size and latest time of each key's current life, from its time buckets → dimension, key, count, last_seen."""
    by_key = Window.partitionBy("dimension", "key")
    previous = F.lag("last_seen").over(by_key.orderBy("bucket"))
    gap = F.unix_micros("first_seen") - F.unix_micros(previous)
    flagged = buckets.withColumn("new_life", previous.isNull() | (gap > ttl_us))
    start = F.max(F.when(F.col("new_life"), F.col("bucket"))).over(by_key)
    current = flagged.withColumn("start", start).filter(F.col("bucket") >= F.col("start"))
    return current.groupBy("dimension", "key").agg(
        F.sum("count").cast("long").alias("count"), F.max("last_seen").alias("last_seen"))


def _until(ev: DataFrame, as_of) -> DataFrame:
    return ev.filter(F.col("ts") <= F.lit(as_timestamp(as_of)))


def expiring_counts(ev: DataFrame, ttl=DEFAULT_TTL, as_of=None, dimensions=tuple(DIMENSIONS)) -> DataFrame:
    """Live counters → dimension, key, count, last_seen.

    For each key its events (ts <= as_of) form lives separated by gaps longer
    than ttl; a live key reports the size and the latest time of its current
    life. ``dimensions`` limits the work to some of client, domain, type and
    protocol.
    """
    as_of = as_timestamp(as_of)
    ttl_us = to_micros(ttl)
    cols = ["ts"] + [DIMENSIONS[d][0] for d in dimensions]
    rows = dimension_rows(distinct_events(_until(ev, as_of), cols), dimensions)
    counts = current_lives(life_buckets(rows, ttl_us), F.lit(ttl_us))
    horizon = as_of - to_timedelta(ttl)
    return counts.filter(F.col("last_seen") >= F.lit(horizon))


def generation_marks(buckets: DataFrame, ttl_us: int) -> DataFrame:
    """Flag the ttl-wide buckets (b, lo, hi) where a new generation begins.

    Within a bucket, events are less than ttl apart. If bucket b-1 is empty,
    the previous event is more than ttl before b's first, so a generation
    starts at b; otherwise it starts there when b-1's last event is more than
    ttl before b's first. An equi-join with the table shifted by one bucket
    answers both, with no ordering step.
    """
    prev = buckets.select((F.col("b") + 1).alias("b"), F.col("hi").alias("prev_hi"))
    joined = buckets.join(prev, "b", "left")
    new_gen = F.col("prev_hi").isNull() | (
        (F.unix_micros("lo") - F.unix_micros("prev_hi")) > F.lit(ttl_us))
    return joined.select("b", "lo", "hi", new_gen.alias("new_gen"))


def generation_start(ev: DataFrame, ttl=DEFAULT_TTL, as_of=None):
    """(start, latest) of the current generation of the membership sets.

    The generation begins after the last gap longer than ttl between
    consecutive event times (at the first event if there is none). Returns
    (None, None) when there are no events.
    """
    src = ev if as_of is None else _until(ev, as_of)
    return spans_generation(src.select(F.col("ts").alias("lo"), F.col("ts").alias("hi")), ttl)


def spans_generation(spans: DataFrame, ttl=DEFAULT_TTL):
    """generation_start from spans of time (lo, hi) that begin and end with an event.

    A span may not cross a multiple of ttl since the epoch, as whole days do not if ttl is a number of days.
    """
    ttl_us = to_micros(ttl)
    buckets = spans.groupBy(micros_bucket(F.col("lo"), ttl_us).alias("b")).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    marks = generation_marks(buckets, ttl_us)
    row = marks.agg(F.max(F.when(F.col("new_gen"), F.col("lo"))).alias("start"),
                    F.max("hi").alias("latest")).first()
    return from_collected(row["start"]), from_collected(row["latest"])


def current_uniques(ev: DataFrame, ttl=DEFAULT_TTL, as_of=None, expire: bool = True) -> DataFrame:
    """One row: unique_clients, unique_domains of the current generation.

    With ``expire`` both are 0 when the latest event is more than ttl before
    ``as_of`` (the sets have expired).
    """
    start, latest = generation_start(ev, ttl, as_of)
    src = ev if as_of is None else _until(ev, as_of)
    if start is None or (expire and as_of is not None
                         and latest < as_timestamp(as_of) - to_timedelta(ttl)):
        src = src.limit(0)
    else:
        src = src.filter(F.col("ts") >= F.lit(start))
    return src.agg(F.count_distinct("src_ip").alias("unique_clients"),
                   F.count_distinct("domain").alias("unique_domains"))


def _live(ev, dimension, ttl, as_of):
    return expiring_counts(ev, ttl, as_of, (dimension,))


def live_top_clients(ev: DataFrame, limit: int = 10, ttl=DEFAULT_TTL, as_of=None) -> DataFrame:
    """Busiest clients among live counters → ip, count."""
    live = _live(ev, "client", ttl, as_of).select(F.col("key").alias("ip"), "count")
    return top_by(live, "ip", limit)


def live_top_domains(ev: DataFrame, limit: int = 10, ttl=DEFAULT_TTL, as_of=None) -> DataFrame:
    """Busiest domains among live counters → domain, count."""
    live = _live(ev, "domain", ttl, as_of).select(F.col("key").alias("domain"), "count")
    return top_by(live, "domain", limit)


def live_record_types(ev: DataFrame, ttl=DEFAULT_TTL, as_of=None) -> DataFrame:
    """Live record type counters, largest first → record_type, count."""
    live = _live(ev, "type", ttl, as_of).select(F.col("key").alias("record_type"), "count")
    return live.orderBy(F.desc("count"), F.asc("record_type"))


def live_overview(ev: DataFrame, ttl=DEFAULT_TTL, as_of=None) -> DataFrame:
    """Headline row from live state: unique sets, total of live protocol
    counters and the TCP share of that total."""
    as_of = as_timestamp(as_of)
    uniq = current_uniques(ev, ttl, as_of)
    proto = _live(ev, "protocol", ttl, as_of).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_queries"),
        F.coalesce(F.sum(F.when(F.col("key") == "TCP", F.col("count"))), F.lit(0)).alias("_tcp"))
    u = uniq.first()
    return proto.select(
        F.lit(u["unique_clients"]).cast("long").alias("unique_clients"),
        F.lit(u["unique_domains"]).cast("long").alias("unique_domains"),
        "total_queries", pct(F.col("_tcp"), F.col("total_queries")).alias("tcp_pct"))


def dataset_diagnostics(ev: DataFrame, as_of=None, ttl=DEFAULT_TTL,
                        recent=timedelta(days=7)) -> DataFrame:
    """One-row data profile of the running store, see ``profile_of_members``.

    Once the generation start (one value) is known, one aggregate of the
    latest time per member answers all of it.
    """
    as_of = as_timestamp(as_of)
    ttl_td, recent_td = to_timedelta(ttl), to_timedelta(recent)
    generation = generation_start(ev, ttl_td, as_of)
    start, latest = generation
    lower = as_of - max(ttl_td, recent_td)
    if start is not None and latest >= as_of - ttl_td:
        lower = min(lower, start)
    scoped = ev.filter((F.col("ts") <= F.lit(as_of)) & (F.col("ts") >= F.lit(lower)))
    # Partial aggregation shrinks hot keys before the shuffle.
    kinds = {"client": "src_ip", "domain": "domain", "type": "record_type", "protocol": "protocol",
             "event": "packet_id"}
    members = scoped.select("ts", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(c).cast("string").alias("key")) for k, c in kinds.items()
    ])).alias("m")).filter(F.col("m.key").isNotNull()).groupBy("m.kind", "m.key").agg(F.max("ts").alias("last"))
    return profile_of_members(members, generation, as_of, ttl_td, recent_td)


def profile_of_members(members: DataFrame, generation: tuple, as_of, ttl=DEFAULT_TTL, recent=timedelta(days=7)) -> DataFrame:
    """The data profile from the latest time (last) of each key of a kind: client, domain, type, protocol and event.

    client/domain/type/protocol_keys are live counters, recent_events the
    events of the last seven days, unique_clients/unique_domains the
    membership sets of the current generation; total_keys adds one for each
    non-empty index or set and has_data tells whether anything is stored.
    """
    as_of, ttl, recent = as_timestamp(as_of), to_timedelta(ttl), to_timedelta(recent)
    start, latest = generation
    sets_live = start is not None and latest >= as_of - ttl
    live_from, recent_from = as_of - ttl, as_of - recent
    last, kind = F.col("last"), F.col("kind")

    def since(k, t):
        return F.count_if((kind == k) & (last >= F.lit(t)))

    def set_size(k):
        return since(k, start) if sets_live else F.lit(0).cast("long")

    agg = members.agg(
        since("client", live_from).alias("client_keys"),
        since("domain", live_from).alias("domain_keys"),
        since("type", live_from).alias("type_keys"),
        since("protocol", live_from).alias("protocol_keys"),
        since("event", recent_from).alias("recent_events"),
        set_size("client").alias("unique_clients"),
        set_size("domain").alias("unique_domains"))
    total = (F.col("client_keys") + F.col("domain_keys") + F.col("type_keys") + F.col("protocol_keys")
             + F.col("recent_events")
             + (F.col("recent_events") > 0).cast("long")
             + (F.col("unique_clients") > 0).cast("long")
             + (F.col("unique_domains") > 0).cast("long"))
    return agg.withColumn("total_keys", total.cast("long")).withColumn(
        "has_data", F.col("total_keys") > 0)


class NoDataError(RuntimeError):
    """Raised when the store holds no data at all."""


def require_data(diagnostics: DataFrame) -> DataFrame:
    """The diagnostics row, computed once; raises NoDataError when has_data is false."""
    row = diagnostics.first()
    if row is None or not row["has_data"]:
        raise NoDataError("the store holds no DNS data")
    return diagnostics.sparkSession.createDataFrame([row], diagnostics.schema)
