"""From decoded packets to typed DNS events.

All operators here are narrow transformations (no shuffle): they are pure
Column expressions, so they stay inside whole-stage code generation and their
filters are pushed into the Parquet scan where the predicate allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dnslens.functions.names import clean_name, record_type_name, text_of
from dnslens.schemas import ANSWERS, QUERIES

PORT_MATCHES = ("dst", "either")

# Reasons a packet does not become an event, in the order they are checked.
REJECT_REASONS = ("decode_error", "not_ipv4", "not_tcp_udp", "no_dns", "no_record", "port_not_53")


def filter_traffic(packets: DataFrame, port: int | None = 53, protocol: str | None = None,
                   host: str | None = None, interface: str | None = None) -> DataFrame:
    """Select packets as a capture filter would.

    Each argument left as None sets no condition. ``port`` matches either end,
    ``protocol`` the transport ignoring case, ``host`` either address as text
    and ``interface`` the capture label exactly. A null field never matches a
    set condition.
    """
    cond = F.lit(True)
    if port is not None:
        cond = cond & ((F.col("src_port") == port) | (F.col("dst_port") == port))
    if protocol is not None:
        cond = cond & (F.upper(F.col("transport")) == protocol.upper())
    if host is not None:
        cond = cond & ((F.col("src_ip") == host) | (F.col("dst_ip") == host))
    if interface is not None:
        cond = cond & (F.col("interface") == interface)
    return packets.filter(F.coalesce(cond, F.lit(False)))


def _port_ok(port_match: str) -> Column:
    if port_match not in PORT_MATCHES:
        raise ValueError(f"port_match must be one of {PORT_MATCHES}, got {port_match!r}")
    if port_match == "dst":
        return F.col("dst_port") == 53
    return (F.col("src_port") == 53) | (F.col("dst_port") == 53)


def _has_record() -> Column:
    query_ok = (F.col("qr") == 0) & (F.size("questions") >= 1)
    response_ok = (F.col("qr") == 1) & (F.size("answer_rrs") >= 1) & (F.col("ancount") >= 1)
    return F.coalesce(query_ok, F.lit(False)) | F.coalesce(response_ok, F.lit(False))


def _rule_checks(port_match: str) -> list[tuple[str, Column]]:
    """(reason, failed) pairs; each `failed` is a non-null boolean."""
    def failed(ok: Column) -> Column:
        return ~F.coalesce(ok, F.lit(False))
    return [
        ("decode_error", F.col("decode_error").isNotNull()),
        ("not_ipv4", failed(F.col("ip_version") == 4)),
        ("not_tcp_udp", failed(F.col("transport").isin("TCP", "UDP"))),
        ("no_dns", failed(F.col("has_dns"))),
        ("no_record", ~_has_record()),
        ("port_not_53", failed(_port_ok(port_match))),
    ]


def admitted(port_match: str = "dst") -> Column:
    """Predicate of packets that become DNS events."""
    # A plain conjunction, so the simple comparisons reach the Parquet scan as
    # pushed filters; a null anywhere makes the row fail, as in the rules.
    return (F.col("decode_error").isNull() & (F.col("ip_version") == 4)
            & F.col("transport").isin("TCP", "UDP") & (F.col("has_dns") == F.lit(True))
            & _port_ok(port_match) & _has_record())


def admit_dns(packets: DataFrame, port_match: str = "dst") -> DataFrame:
    """Keep IPv4 TCP/UDP DNS packets to port 53 that carry a question (query)
    or an answer (response); rows are returned unchanged."""
    return packets.filter(admitted(port_match))


def reject_reason(port_match: str = "dst") -> Column:
    """The first admission rule a packet fails, or 'admitted'."""
    expr = None
    for reason, fails in _rule_checks(port_match):
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr.otherwise(F.lit("admitted"))


def reject_reasons(packets: DataFrame, port_match: str = "dst") -> DataFrame:
    """Packets per first failed admission rule; always seven rows, zero-filled.

    One pass with conditional counts (a single-row partial/final aggregate),
    then an unpivot of that row: no join and no shuffle of packet rows.
    """
    reason = reject_reason(port_match)
    names = list(REJECT_REASONS) + ["admitted"]
    counts = packets.select(reason.alias("reason")).agg(
        *[F.count_if(F.col("reason") == n).alias(n) for n in names])
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) AS (reason, packets)")


def _question_records() -> Column:
    first = F.slice(F.coalesce(F.col("questions"), F.array()), 1, 1)
    recs = F.transform(first, lambda q: F.struct(
        clean_name(q["name"]).alias("domain"),
        record_type_name(q["type_code"]).alias("type"),
        q["type_code"].alias("type_code")))
    return F.when(F.col("qr") == 0, recs).otherwise(F.array().cast(QUERIES)).cast(QUERIES)


def _answer_records() -> Column:
    rrs = F.coalesce(F.col("answer_rrs"), F.array())
    n = F.least(F.greatest(F.coalesce(F.col("ancount"), F.lit(0)), F.lit(0)), F.size(rrs))
    recs = F.transform(F.slice(rrs, 1, n), lambda a: F.struct(
        clean_name(a["name"]).alias("domain"),
        record_type_name(a["type_code"]).alias("type"),
        a["type_code"].alias("type_code"),
        F.coalesce(text_of(a["data"]), F.lit("")).alias("data")))
    return F.when(F.col("qr") == 1, recs).otherwise(F.array().cast(ANSWERS)).cast(ANSWERS)


def _dns_rows(packets: DataFrame) -> DataFrame:
    return packets.filter(F.col("decode_error").isNull() & F.coalesce(F.col("has_dns"), F.lit(False)))


def extract_questions(packets: DataFrame) -> DataFrame:
    """packet_id and the question record of each decoded DNS packet.

    Queries keep exactly their first question; responses and questionless
    packets get an empty array.
    """
    return _dns_rows(packets).select("packet_id", _question_records().alias("queries"))


def extract_answers(packets: DataFrame) -> DataFrame:
    """packet_id and the answer records of each decoded DNS packet, in wire
    order, up to the lesser of the declared and present counts."""
    return _dns_rows(packets).select("packet_id", _answer_records().alias("answers"))


def to_events(packets: DataFrame, port_match: str = "dst") -> DataFrame:
    """Admitted packets as typed DNS events.

    The main domain and type come from the question record, else from the
    first answer record, so a response led by a CNAME has type CNAME.
    """
    q = _question_records().alias("queries")
    a = _answer_records().alias("answers")
    staged = admit_dns(packets, port_match).select(
        "packet_id", "ts", "src_ip", "dst_ip", F.col("transport").alias("protocol"),
        (F.col("qr") == 0).alias("is_query"), (F.col("qr") == 1).alias("is_response"),
        "dns_id", "opcode", F.when(F.col("qr") == 1, F.col("rcode")).alias("rcode"), q, a)
    lead = F.coalesce(F.get(F.col("queries"), 0), F.get(F.col("answers"), 0).dropFields("data"))
    return staged.withColumn("lead", lead).select(
        "packet_id", "ts", "src_ip", "dst_ip", "protocol", "is_query", "is_response",
        F.col("lead.domain").alias("domain"), F.col("lead.type").alias("record_type"),
        F.col("lead.type_code").alias("record_type_code"),
        "dns_id", "opcode", "rcode", "queries", "answers")


def capture_stats(packets: DataFrame, port_match: str = "dst") -> DataFrame:
    """One row: total_packets, dns_packets (admitted), their tcp_count and
    udp_count (anything admitted but TCP), and decode errors."""
    ok = F.coalesce(admitted(port_match), F.lit(False))
    return packets.agg(
        F.count(F.lit(1)).alias("total_packets"),
        F.count_if(ok).alias("dns_packets"),
        F.count_if(ok & (F.col("transport") == "TCP")).alias("tcp_count"),
        F.count_if(ok & ~F.coalesce(F.col("transport") == "TCP", F.lit(False))).alias("udp_count"),
        F.count_if(F.col("decode_error").isNotNull()).alias("errors"),
    )
