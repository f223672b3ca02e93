"""Admission and event building, on hand-made packets and against a Python twin."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dnslens.operators import packets as P
from dnslens.schemas import PACKETS
from tests.conftest import data_root

T0 = datetime(2025, 12, 1, 12, 0, tzinfo=timezone.utc)


def pkt(pid, **kw):
    base = dict(packet_id=pid, ts=T0, interface="eth0", ip_version=4, src_ip="10.0.0.1",
                dst_ip="192.0.2.53", transport="UDP", src_port=40000, dst_port=53, has_dns=True,
                dns_id=1, qr=0, opcode=0, rcode=0, ancount=0,
                questions=[(b"www.example.com.", 1)], answer_rrs=[], decode_error=None)
    base.update(kw)
    return tuple(base[f.name] for f in PACKETS.fields)


@pytest.fixture()
def edge_packets(spark):
    rows = [
        pkt(1),
        pkt(2, transport="TCP"),
        pkt(3, ip_version=6),
        pkt(4, has_dns=False, questions=None),
        pkt(5, questions=[]),
        pkt(6, questions=[(b"first.example.", 1), (b"second.example.", 28)]),
        pkt(7, questions=[(b"WWW.Example.com..", 1)]),
        pkt(8, questions=[(b".", 1)]),
        pkt(9, questions=[(b"a\xffb.", 1)]),
        pkt(10, questions=[(b"rev.in-addr.arpa.", 12)]),
        pkt(11, dst_port=5353),
        pkt(12, qr=1, src_port=53, dst_port=40000, ancount=1, questions=[],
            answer_rrs=[(b"www.example.com.", 1, b"192.0.2.1")]),
        pkt(13, qr=1, src_port=53, dst_port=53, ancount=2, questions=[],
            answer_rrs=[(b"www.example.com.", 5, b"cdn.example.net."), (b"cdn.example.net.", 1, b"192.0.2.7")]),
        pkt(14, qr=1, src_port=53, dst_port=53, rcode=3, ancount=0, questions=[], answer_rrs=[]),
        pkt(15, qr=1, src_port=53, dst_port=53, ancount=3, questions=[],
            answer_rrs=[(b"one.example.", 1, None)]),
        pkt(16, decode_error="truncated", ip_version=None, transport=None, src_port=None, dst_port=None,
            src_ip=None, dst_ip=None,
            has_dns=None, questions=None, qr=None),
        pkt(17, transport="ICMP", src_port=None, dst_port=None, has_dns=False, questions=None),
    ]
    return spark.createDataFrame(rows, PACKETS)


def by_id(df):
    return {r["packet_id"]: r for r in df.collect()}


def test_events_follow_the_admission_rules(edge_packets):
    ev = by_id(P.to_events(edge_packets))
    assert sorted(ev) == [1, 2, 6, 7, 8, 9, 10, 13, 15]
    assert (ev[1]["domain"], ev[1]["record_type"], ev[1]["protocol"], ev[1]["rcode"]) == \
        ("www.example.com", "A", "UDP", None)
    assert ev[1]["answers"] == [] and ev[1]["is_query"] and not ev[1]["is_response"]
    assert ev[2]["protocol"] == "TCP"
    assert ev[6]["domain"] == "first.example" and len(ev[6]["queries"]) == 1
    assert ev[7]["domain"] == "WWW.Example.com"
    assert ev[8]["domain"] == ""
    assert ev[9]["domain"] == "a�b"
    assert ev[10]["record_type"] == "UNKNOWN(12)"
    assert (ev[13]["record_type"], ev[13]["domain"], len(ev[13]["answers"]), ev[13]["queries"], ev[13]["rcode"]) == \
        ("CNAME", "www.example.com", 2, [], 0)
    assert ev[13]["answers"][0]["data"] == "cdn.example.net."
    assert len(ev[15]["answers"]) == 1 and ev[15]["answers"][0]["data"] == ""


def test_port_match_either_admits_ordinary_responses(edge_packets):
    ev = by_id(P.to_events(edge_packets, port_match="either"))
    assert 12 in ev and ev[12]["is_response"] and ev[12]["domain"] == "www.example.com"
    with pytest.raises(ValueError):
        P.admit_dns(edge_packets, port_match="src")


def test_reject_reasons_take_the_first_failed_rule(edge_packets):
    got = {r["reason"]: r["packets"] for r in P.reject_reasons(edge_packets).collect()}
    assert got == {"decode_error": 1, "not_ipv4": 1, "not_tcp_udp": 1, "no_dns": 1, "no_record": 2,
                   "port_not_53": 2, "admitted": 9}
    assert sum(got.values()) == edge_packets.count()


def test_capture_stats_counts(edge_packets):
    row = P.capture_stats(edge_packets).first()
    assert (row.total_packets, row.dns_packets, row.tcp_count, row.udp_count, row.errors) == (17, 9, 1, 8, 1)


def test_capture_stats_on_empty_input(spark):
    row = P.capture_stats(spark.createDataFrame([], PACKETS)).first()
    assert tuple(row) == (0, 0, 0, 0, 0)


def test_filter_traffic_conditions(edge_packets):
    assert P.filter_traffic(edge_packets).count() == 14
    assert P.filter_traffic(edge_packets, port=None, protocol="tcp").count() == 1
    assert P.filter_traffic(edge_packets, port=None, host="192.0.2.53").count() == 16
    assert P.filter_traffic(edge_packets, port=None, interface="eth1").count() == 0
    assert P.filter_traffic(edge_packets, port=5353).count() == 1


TYPES = {1: "A", 2: "NS", 5: "CNAME", 6: "SOA", 15: "MX", 16: "TXT", 28: "AAAA", 33: "SRV", 255: "ANY"}


def py_name(raw):
    return bytes(raw).decode("utf-8", errors="replace").rstrip(".")


def py_type(code):
    return TYPES.get(code, f"UNKNOWN({code})")


def py_event(r, port_match="dst"):
    port_ok = r.dst_port == 53 or (port_match == "either" and r.src_port == 53)
    qs, ans = r.questions or [], r.answer_rrs or []
    has = (r.qr == 0 and len(qs) >= 1) or (r.qr == 1 and len(ans) >= 1 and (r.ancount or 0) >= 1)
    if not (r.decode_error is None and r.ip_version == 4 and r.transport in ("TCP", "UDP")
            and r.has_dns and port_ok and has):
        return None
    queries = [(py_name(qs[0].name), py_type(qs[0].type_code), qs[0].type_code)] if r.qr == 0 else []
    answers = []
    if r.qr == 1:
        for a in ans[:max(0, min(r.ancount or 0, len(ans)))]:
            data = "" if a.data is None else bytes(a.data).decode("utf-8", errors="replace")
            answers.append((py_name(a.name), py_type(a.type_code), a.type_code, data))
    lead = queries[0] if queries else answers[0][:3]
    return (r.packet_id, r.src_ip, r.protocol if False else r.transport, r.qr == 0, r.qr == 1, lead[0], lead[1],
            lead[2], r.rcode if r.qr == 1 else None, tuple(queries), tuple(answers))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("port_match", ["dst", "either"])
def test_to_events_equals_python_twin(spark, folder, port_match):
    src = spark.read.parquet(os.path.join(data_root(), folder, "dns_packets.parquet"))
    want = sorted(e for e in (py_event(r, port_match) for r in src.collect()) if e is not None)
    got = sorted(
        (r.packet_id, r.src_ip, r.protocol, r.is_query, r.is_response, r.domain, r.record_type,
         r.record_type_code, r.rcode, tuple(tuple(q) for q in r.queries), tuple(tuple(a) for a in r.answers))
        for r in P.to_events(src, port_match).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extract_sections_equal_python_twin(spark, folder):
    src = spark.read.parquet(os.path.join(data_root(), folder, "dns_packets.parquet"))
    rows = [r for r in src.collect() if r.decode_error is None and r.has_dns]
    q_want = {r.packet_id: [(py_name(r.questions[0].name), py_type(r.questions[0].type_code),
                             r.questions[0].type_code)] if r.qr == 0 and r.questions else [] for r in rows}
    q_got = {r.packet_id: [tuple(x) for x in r.queries] for r in P.extract_questions(src).collect()}
    assert q_got == q_want
    a_got = {r.packet_id: [tuple(x) for x in r.answers] for r in P.extract_answers(src).collect()}
    for r in rows:
        if r.qr != 1:
            assert a_got[r.packet_id] == []
        else:
            n = max(0, min(r.ancount or 0, len(r.answer_rrs or [])))
            assert len(a_got[r.packet_id]) == n
    assert all(not d.endswith(".") for v in q_got.values() for d, _, _ in v)


def test_events_have_exactly_one_direction(spark):
    src = spark.read.parquet(os.path.join(data_root(), "odd", "dns_packets.parquet"))
    ev = P.to_events(src)
    assert ev.filter(F.col("is_query") == F.col("is_response")).count() == 0
