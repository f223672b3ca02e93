"""Dashboard reports over typed DNS events.

Every report counts each event once (rows sharing a packet_id are
re-deliveries) and takes an optional lookback: ``hours=None`` means every
row; otherwise a row belongs when ``as_of - hours <= ts <= as_of``.

Aggregations are hash aggregates with map-side partial aggregation, so a
key holding a large share of the rows (a hot domain, a forwarder, the UDP
protocol) collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dnslens.functions.timecols import in_period, pct, safe_ratio
from dnslens.operators.events import events_in_period, lookback
from dnslens.operators.ordering import number_rows

DEFAULT_PERIODS = (1, 6, 24, 48)

# Column holding the key of each report dimension, and its output name.
DIMENSIONS = {
    "client": ("src_ip", "ip"),
    "domain": ("domain", "domain"),
    "type": ("record_type", "record_type"),
    "protocol": ("protocol", "protocol"),
}


def _check_limit(limit: int) -> int:
    if limit is None or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    return int(limit)


def counts_by(ev: DataFrame, col: str, out: str | None = None, hours=None, as_of=None) -> DataFrame:
    """Events per distinct value of ``col`` → (out, count)."""
    return (events_in_period(ev, hours, as_of, [col])
            .groupBy(F.col(col).alias(out or col))
            .agg(F.count(F.lit(1)).alias("count")))


def top_by(counts: DataFrame, key: str, limit: int) -> DataFrame:
    """First ``limit`` rows by count descending, then key ascending (code point order).

    orderBy followed by limit plans as TakeOrderedAndProject: each task keeps
    its own top ``limit`` and only those reach the final merge.
    """
    limit = _check_limit(limit)
    return counts.orderBy(F.desc("count"), F.asc(key)).limit(limit)


def client_counts(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Events per client (source address) → ip, count."""
    return counts_by(ev, "src_ip", "ip", hours, as_of)


def domain_counts(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Events per requested name, case-sensitive, '' included → domain, count."""
    return counts_by(ev, "domain", "domain", hours, as_of)


def record_type_stats(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Events per record type name, largest first → record_type, count."""
    return counts_by(ev, "record_type", "record_type", hours, as_of).orderBy(
        F.desc("count"), F.asc("record_type"))


def protocol_stats(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Events per observed transport protocol → protocol, count."""
    return counts_by(ev, "protocol", "protocol", hours, as_of)


def unique_clients(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Exact number of distinct source addresses.

    Re-deliveries repeat a value already counted, so no packet_id
    de-duplication is needed for a distinct count.
    """
    return lookback(ev, hours, as_of).agg(F.count_distinct("src_ip").alias("unique_clients"))


def unique_domains(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Exact number of distinct names; '' is one value."""
    return lookback(ev, hours, as_of).agg(F.count_distinct("domain").alias("unique_domains"))


def top_clients(ev: DataFrame, limit: int = 10, hours=None, as_of=None) -> DataFrame:
    """Busiest clients → ip, count."""
    _check_limit(limit)
    return top_by(client_counts(ev, hours, as_of), "ip", limit)


def top_domains(ev: DataFrame, limit: int = 10, hours=None, as_of=None) -> DataFrame:
    """Most requested names → domain, count."""
    _check_limit(limit)
    return top_by(domain_counts(ev, hours, as_of), "domain", limit)


def top_record_types(ev: DataFrame, limit: int = 5, hours=None, as_of=None) -> DataFrame:
    """Most frequent record types → record_type, count."""
    _check_limit(limit)
    return top_by(counts_by(ev, "record_type", "record_type", hours, as_of), "record_type", limit)


def ranked(counts: DataFrame, key: str) -> DataFrame:
    """Every row numbered by count descending then key ascending → rank, key, count."""
    out = number_rows(counts, [F.desc("count"), F.asc(key)], "rank")
    return out.select("rank", key, "count")


def ranked_clients(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Every client numbered from 1, busiest first → rank, ip, count."""
    return ranked(client_counts(ev, hours, as_of), "ip")


def ranked_domains(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Every domain numbered from 1, busiest first → rank, domain, count."""
    return ranked(domain_counts(ev, hours, as_of), "domain")


def _is_tcp():
    return F.coalesce(F.col("protocol") == "TCP", F.lit(False))


def _keyed(ev: DataFrame, kinds: dict) -> DataFrame:
    """One row per distinct (kind, key): the event itself keyed by packet_id
    (so copies collapse) and each listed member column, with a TCP flag.
    One aggregate, partial on every map task, replaces a de-duplication
    shuffle followed by distinct counts."""
    parts = [F.struct(F.lit("event").alias("kind"), F.col("packet_id").cast("string").alias("key"),
                      _is_tcp().alias("tcp"))]
    parts += [F.struct(F.lit(k).alias("kind"), F.col(c).alias("key"), F.lit(False).alias("tcp"))
              for k, c in kinds.items()]
    rows = ev.select(F.explode(F.array(*parts)).alias("m")).filter(F.col("m.key").isNotNull())
    return rows.groupBy("m.kind", "m.key").agg(F.max("m.tcp").alias("tcp"))


def overview(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Headline row: unique_clients, unique_domains, total_queries, tcp_pct."""
    keyed = _keyed(lookback(ev, hours, as_of), {"client": "src_ip", "domain": "domain"})
    kind = F.col("kind")
    agg = keyed.agg(
        F.count_if(kind == "client").alias("unique_clients"),
        F.count_if(kind == "domain").alias("unique_domains"),
        F.count_if(kind == "event").alias("total_queries"),
        F.count_if((kind == "event") & F.col("tcp")).alias("_tcp"))
    return agg.select("unique_clients", "unique_domains", "total_queries",
                      pct(F.col("_tcp"), F.col("total_queries")).alias("tcp_pct"))


def protocol_split(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """Two rows, TCP and UDP (anything not TCP), zero-filled → protocol, count, pct.

    No rows when there are no events.
    """
    agg = events_in_period(ev, hours, as_of, ["protocol"]).agg(
        F.count_if(_is_tcp()).alias("tcp"), F.count(F.lit(1)).alias("total"))
    rows = agg.filter(F.col("total") > 0).selectExpr(
        "total", "stack(2, 'TCP', tcp, 'UDP', total - tcp) AS (protocol, count)")
    return rows.select("protocol", "count", pct(F.col("count"), F.col("total")).alias("pct"))


def _summary(ev: DataFrame, col: str, n_name: str, mean_name: str, hours, as_of) -> DataFrame:
    keyed = _keyed(lookback(ev, hours, as_of), {"member": col})
    agg = keyed.agg(F.count_if(F.col("kind") == "member").alias(n_name),
                    F.count_if(F.col("kind") == "event").alias("total_queries"))
    return agg.select(n_name, "total_queries",
                      safe_ratio(F.col("total_queries"), F.col(n_name)).alias(mean_name))


def client_summary(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """One row: clients, total_queries, mean_per_client."""
    return _summary(ev, "src_ip", "clients", "mean_per_client", hours, as_of)


def domain_summary(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """One row: domains, total_queries, mean_per_domain."""
    return _summary(ev, "domain", "domains", "mean_per_domain", hours, as_of)


def period_summaries(events: DataFrame, periods, as_of, ts_col: str = "ts",
                     key_col: str = "packet_id") -> DataFrame:
    """One row per period, also when empty: hours, total_queries,
    unique_clients, unique_domains, tcp_count, udp_count, tcp_pct.

    Rows of ``events`` that share ``key_col`` are copies of one event. The
    widest period is filtered at the scan, then each row becomes three keyed
    rows (the event, its client, its domain) and one aggregate keeps the
    latest time per key: copies of an event collapse, and a client or domain
    is in a period exactly when its latest time is. A final single-row
    aggregate of conditional counts and a stack give one row per period, so
    empty periods get zeros without a join, in a single shuffle.
    """
    if any(h != int(h) for h in periods):
        raise ValueError("periods are whole hours")
    periods = sorted({int(h) for h in periods})
    if not periods:
        raise ValueError("at least one period is required")
    scoped = lookback(events, max(periods), as_of, ts_col)
    keyed = scoped.select(F.col(ts_col).alias("t"), F.explode(F.array(
        F.struct(F.lit("event").alias("kind"), F.col(key_col).cast("string").alias("key"), _is_tcp().alias("tcp")),
        F.struct(F.lit("client").alias("kind"), F.col("src_ip").alias("key"), F.lit(False).alias("tcp")),
        F.struct(F.lit("domain").alias("kind"), F.col("domain").alias("key"), F.lit(False).alias("tcp")),
    )).alias("m")).filter(F.col("m.key").isNotNull())
    rows = keyed.groupBy("m.kind", "m.key").agg(F.max("t").alias("t"), F.max("m.tcp").alias("tcp"))
    aggs = []
    for h in periods:
        inside = in_period(F.col("t"), h, as_of)
        aggs += [
            F.count_if(inside & (F.col("kind") == "event")).alias(f"t{h}"),
            F.count_if(inside & (F.col("kind") == "client")).alias(f"c{h}"),
            F.count_if(inside & (F.col("kind") == "domain")).alias(f"d{h}"),
            F.count_if(inside & (F.col("kind") == "event") & F.col("tcp")).alias(f"p{h}"),
        ]
    stack = ", ".join(f"{h}, t{h}, c{h}, d{h}, p{h}" for h in periods)
    out = rows.agg(*aggs).selectExpr(
        f"stack({len(periods)}, {stack}) AS (hours, total_queries, unique_clients, unique_domains, tcp_count)")
    return out.select(
        F.col("hours").cast("int").alias("hours"), "total_queries", "unique_clients", "unique_domains",
        "tcp_count", (F.col("total_queries") - F.col("tcp_count")).alias("udp_count"),
        pct(F.col("tcp_count"), F.col("total_queries")).alias("tcp_pct"))


def period_stats(ev: DataFrame, periods=DEFAULT_PERIODS, as_of=None) -> DataFrame:
    """Traffic summary for each lookback period (1, 6, 24 and 48 hours by default)."""
    return period_summaries(ev, periods, as_of)


def type_mix(events: DataFrame) -> DataFrame:
    """record_type, count, pct of one set of distinct events; no rows when empty.

    The share's denominator is a scalar subquery (a partial/final aggregate
    evaluated once), so no step gathers the per-type rows in one task.
    """
    counts = events.groupBy("record_type").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.select("record_type", "count", pct(F.col("count"), total).alias("pct"))


def period_record_types(ev: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Record type mix of one lookback period → record_type, count, pct."""
    return type_mix(events_in_period(ev, hours, as_of, ["record_type"]))


def distinct_members(ev: DataFrame, hours=None, as_of=None) -> DataFrame:
    """The distinct clients and domains of a period as rows → dimension, key."""
    members = lookback(ev, hours, as_of).select(F.explode(F.array(
        F.struct(F.lit("client").alias("dimension"), F.col("src_ip").alias("key")),
        F.struct(F.lit("domain").alias("dimension"), F.col("domain").alias("key")))).alias("m"))
    return members.select("m.dimension", "m.key").distinct()


__all__ = [
    "client_counts", "domain_counts", "record_type_stats", "protocol_stats", "unique_clients",
    "unique_domains", "top_clients", "top_domains", "top_record_types", "ranked_clients",
    "ranked_domains", "overview", "protocol_split", "client_summary", "domain_summary",
    "period_stats", "period_summaries", "period_record_types", "type_mix", "distinct_members",
    "counts_by", "top_by", "ranked",
]
