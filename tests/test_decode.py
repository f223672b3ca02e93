"""Frame decoding and capture files, on wire bytes laid out from RFC 791, 768 and 1035."""

import os
import struct
from datetime import datetime, timezone

import pytest

from dnslens.schemas import FRAMES
from dnslens.sources.frames import decode_failures, decode_frame, decode_packets, read_name

ETH = bytes.fromhex("0200000000020200000000010800")
IPV4 = bytes.fromhex("4500003d000100004011ae790a000001c0000235")
UDP = bytes.fromhex("9c40003500290000")
QUERY = bytes.fromhex("12340100000100000000000003777777076578616d706c6503636f6d0000010001")
RESPONSE = bytes.fromhex("12348180000100010000000003777777076578616d706c6503636f6d0000010001"
                         "c00c000100010000003c0004c0000201")


def ipv4(proto, payload, src=b"\x0a\x00\x00\x01", dst=b"\xc0\x00\x02\x35"):
    total = 20 + len(payload)
    return struct.pack("!BBHHHBBH4s4s", 0x45, 0, total, 1, 0, 64, proto, 0, src, dst) + payload


def udp(sport, dport, payload):
    return struct.pack("!HHHH", sport, dport, 8 + len(payload), 0) + payload


def tcp(sport, dport, payload):
    return struct.pack("!HHIIBBHHH", sport, dport, 0, 0, 5 << 4, 0x18, 1024, 0, 0) + payload


def test_default_query_frame():
    row = decode_frame(1, ETH + IPV4 + UDP + QUERY)
    assert row["decode_error"] is None
    assert (row["ip_version"], row["src_ip"], row["dst_ip"], row["transport"]) == (4, "10.0.0.1", "192.0.2.53", "UDP")
    assert (row["src_port"], row["dst_port"], row["has_dns"], row["dns_id"], row["qr"]) == (40000, 53, True, 4660, 0)
    assert row["questions"] == [{"name": b"www.example.com.", "type_code": 1}]
    assert row["answer_rrs"] == [] and row["ancount"] == 0


def test_compressed_answer_and_pointer_loop():
    msg = RESPONSE
    row = decode_frame(1, ETH + ipv4(17, udp(53, 53, msg)))
    assert row["qr"] == 1 and row["rcode"] == 0 and row["ancount"] == 1
    assert row["answer_rrs"] == [{"name": b"www.example.com.", "type_code": 1, "data": b"192.0.2.1"}]
    looped = msg.replace(bytes.fromhex("c00c"), bytes.fromhex("c021"))
    bad = decode_frame(1, ETH + ipv4(17, udp(53, 53, looped)))
    assert bad["decode_error"] and bad["ip_version"] is None and bad["questions"] is None


def test_tcp_length_prefix_vlan_and_cooked_capture():
    seg = tcp(40000, 53, struct.pack("!H", len(QUERY)) + QUERY)
    row = decode_frame(1, ETH + ipv4(6, seg))
    assert row["transport"] == "TCP" and row["has_dns"] and row["questions"][0]["name"] == b"www.example.com."
    vlan = ETH[:12] + bytes.fromhex("8100000a0800") + IPV4 + UDP + QUERY
    assert decode_frame(1, vlan)["questions"][0]["type_code"] == 1
    sll = bytes(14) + bytes.fromhex("0800") + IPV4 + UDP + QUERY
    assert decode_frame(113, sll)["dst_ip"] == "192.0.2.53"


def test_ipv6_and_non_ip_and_non_dns():
    payload = udp(40000, 53, QUERY)
    ip6 = struct.pack("!IHBB16s16s", 6 << 28, len(payload), 17, 64,
                      bytes.fromhex("fd000000000000000000000000000001"),
                      bytes.fromhex("20010db8000000000000000000000035")) + payload
    row = decode_frame(1, ETH[:12] + bytes.fromhex("86dd") + ip6)
    assert (row["ip_version"], row["src_ip"], row["dst_ip"], row["has_dns"]) == (6, "fd00::1", "2001:db8::35", True)
    arp = decode_frame(1, ETH[:12] + bytes.fromhex("0806") + bytes(28))
    assert arp["ip_version"] is None and arp["has_dns"] is False and arp["decode_error"] is None
    https = decode_frame(1, ETH + ipv4(6, tcp(40000, 443, b"\x16\x03\x01")))
    assert https["transport"] == "TCP" and https["dst_port"] == 443 and not https["has_dns"]
    icmp = decode_frame(1, ETH + ipv4(1, bytes(8)))
    assert icmp["transport"] == "ICMP" and icmp["src_port"] is None


def test_truncated_and_empty_frames_are_rows_with_errors():
    for frame in (b"", ETH + IPV4 + UDP + QUERY[:20], ETH[:10]):
        row = decode_frame(1, frame)
        assert row["decode_error"] and all(row[k] is None for k in row if k != "decode_error")


def test_declared_answers_beyond_message_end_stop_cleanly():
    head = bytearray(RESPONSE)
    head[7] = 3
    row = decode_frame(1, ETH + ipv4(17, udp(53, 53, bytes(head))))
    assert row["decode_error"] is None and row["ancount"] == 3 and len(row["answer_rrs"]) == 1


def test_read_name_root_and_invalid_bytes():
    assert read_name(b"\x00", 0) == (b".", 1)
    assert read_name(b"\x03a\xffb\x00", 0)[0] == b"a\xffb."


def test_decode_packets_job_keeps_every_frame(spark):
    ts = datetime(2025, 12, 20, 8, 0, tzinfo=timezone.utc)
    frames = spark.createDataFrame([
        (1, ts, "eth0", 1, bytearray(ETH + IPV4 + UDP + QUERY)),
        (2, ts, None, 1, bytearray(b"")),
        (3, ts, "any", 113, bytearray(bytes(14) + bytes.fromhex("0800") + IPV4 + UDP + QUERY)),
        (4, ts, "eth0", 1, bytearray(ETH + IPV4 + UDP + QUERY[:15])),
    ], FRAMES)
    out = {r.packet_id: r for r in decode_packets(frames).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1].questions[0].name == b"www.example.com." and out[3].interface == "any"
    assert out[2].decode_error and out[4].decode_error and out[2].ts == out[1].ts
    fails = decode_failures(frames).orderBy("packet_id").collect()
    assert [(r.packet_id, r.frame_length) for r in fails] == [(2, 0), (4, len(ETH + IPV4 + UDP) + 15)]


def pcap(link, records):
    out = [struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, link)]
    for micros, frame in records:
        out.append(struct.pack("<IIII", micros // 1_000_000, micros % 1_000_000, len(frame), len(frame)) + frame)
    return b"".join(out)


def encode_name(name):
    if name == b".":
        return b"\x00"
    if not name.endswith(b"."):
        return None
    labels = name[:-1].split(b".")
    if any(not lab or len(lab) > 63 for lab in labels):
        return None
    return b"".join(bytes([len(lab)]) + lab for lab in labels) + b"\x00"


def encode_rdata(type_code, data):
    import ipaddress
    if data is None:
        return b""
    if type_code == 1:
        return ipaddress.IPv4Address(data.decode()).packed
    if type_code == 28:
        return ipaddress.IPv6Address(data.decode()).packed
    if type_code in (2, 5, 12):
        return encode_name(data)
    return None


def encode_packet(r):
    """Wire bytes of one decoded packet row, or None when the row cannot be re-encoded exactly."""
    import ipaddress
    if None in (r.qr, r.opcode, r.rcode, r.dns_id, r.ancount, r.src_port, r.dst_port, r.src_ip, r.dst_ip):
        return None
    flags = (r.qr << 15) | (r.opcode << 11) | r.rcode
    if r.questions is None or r.answer_rrs is None:
        return None
    qs, ans = r.questions, r.answer_rrs
    msg = [struct.pack("!HHHHHH", r.dns_id, flags, len(qs), r.ancount, 0, 0)]
    for q in qs:
        n = encode_name(bytes(q.name))
        if n is None:
            return None
        msg.append(n + struct.pack("!HH", q.type_code, 1))
    for a in ans:
        n = encode_name(bytes(a.name))
        rd = encode_rdata(a.type_code, None if a.data is None else bytes(a.data))
        if n is None or rd is None or (a.data is None and a.type_code in (1, 28, 2, 5, 12)):
            return None
        msg.append(n + struct.pack("!HHIH", a.type_code, 1, 60, len(rd)) + rd)
    if r.ancount != len(ans):
        return None
    dns = b"".join(msg)
    if r.transport == "TCP":
        l4 = tcp(r.src_port, r.dst_port, struct.pack("!H", len(dns)) + dns)
        proto = 6
    else:
        l4 = udp(r.src_port, r.dst_port, dns)
        proto = 17
    if r.ip_version == 4:
        ip = ipv4(proto, l4, ipaddress.IPv4Address(r.src_ip).packed, ipaddress.IPv4Address(r.dst_ip).packed)
        return ETH + ip
    ip6 = struct.pack("!IHBB16s16s", 6 << 28, len(l4), proto, 64, ipaddress.IPv6Address(r.src_ip).packed,
                      ipaddress.IPv6Address(r.dst_ip).packed) + l4
    return ETH[:12] + bytes.fromhex("86dd") + ip6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_round_trips_packet_rows(spark, folder):
    from tests.conftest import data_root
    src = spark.read.parquet(os.path.join(data_root(), folder, "dns_packets.parquet"))
    rows = [r for r in src.collect() if r.decode_error is None and r.has_dns
            and r.transport in ("UDP", "TCP") and r.ip_version in (4, 6)]
    frames, originals = [], {}
    for r in rows:
        try:
            wire = encode_packet(r)
        except ValueError:
            wire = None
        if wire is not None:
            frames.append((r.packet_id, r.ts, r.interface, 1, bytearray(wire)))
            originals[r.packet_id] = r
    assert len(frames) > 0.5 * len(rows)
    decoded = {r.packet_id: r for r in decode_packets(spark.createDataFrame(frames, FRAMES)).collect()}
    fields = ["ip_version", "src_ip", "dst_ip", "transport", "src_port", "dst_port", "has_dns", "dns_id", "qr",
              "opcode", "rcode", "ancount", "questions", "answer_rrs", "decode_error"]
    for pid, want in originals.items():
        got = decoded[pid]
        for f in fields:
            assert got[f] == want[f], (pid, f, got[f], want[f])


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_distributed_decode_equals_frame_decoder(spark, folder):
    from tests.conftest import data_root
    frames = spark.read.parquet(os.path.join(data_root(), folder, "capture_frames.parquet"))
    want = {r.packet_id: decode_frame(r.link_type, bytes(r.frame)) for r in frames.collect()}
    got = {r.packet_id: r.asDict(recursive=True) for r in decode_packets(frames).collect()}
    assert set(got) == set(want)
    for pid, w in want.items():
        g = got[pid]
        assert (g["decode_error"] is None) == (w["decode_error"] is None), (pid, g["decode_error"], w["decode_error"])
        for k, v in w.items():
            if k != "decode_error":
                assert g[k] == v, (pid, k, g[k], v)
