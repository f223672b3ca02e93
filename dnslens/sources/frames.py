"""Decoding captured link-layer frames into packet headers and DNS sections.

The distributed job (``decode_packets``) reads link, IP and transport
headers with built-in Spark byte expressions and hands only DNS payloads to a
small Python parser inside ``mapInArrow`` (name compression needs a loop).
The job is narrow (no shuffle) and scales with the number of executors.
``decode_frame`` is the same decoding for one frame in plain Python, for
ad-hoc use and as the reference the distributed job is tested against.

Supported: link types 1 (Ethernet, at most one 802.1Q tag) and 113 (Linux
cooked capture); IPv4 (header length from IHL) and IPv6 (fixed 40-byte
header); UDP and TCP ports; DNS over UDP and over TCP (two-byte length
prefix) on port 53 or 5353 at either end, with name compression. Frames are
not reassembled. A frame shorter than its headers declare, or a name with a
compression loop, yields a row with ``decode_error`` instead of failing.
"""

from __future__ import annotations

import ipaddress
import struct

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from dnslens.schemas import PACKETS

LINK_ETHERNET = 1
LINK_LINUX_SLL = 113
ETH_IPV4 = 0x0800
ETH_IPV6 = 0x86DD
ETH_VLAN = 0x8100
DNS_PORTS = (53, 5353)
TRANSPORTS = {6: "TCP", 17: "UDP", 1: "ICMP", 58: "ICMP"}


class Truncated(Exception):
    """The frame ends before what its headers declare."""


class PointerLoop(Exception):
    """A compressed name points back into itself."""


def _need(buf: bytes, end: int) -> None:
    if end > len(buf):
        raise Truncated(f"needs {end} bytes, has {len(buf)}")


def read_name(msg: bytes, pos: int) -> tuple[bytes, int]:
    """A possibly compressed name at ``pos`` → (dotted bytes with trailing dot, next position)."""
    labels = []
    end = None
    visited = set()
    while True:
        _need(msg, pos + 1)
        length = msg[pos]
        if length & 0xC0 == 0xC0:
            _need(msg, pos + 2)
            target = ((length & 0x3F) << 8) | msg[pos + 1]
            if end is None:
                end = pos + 2
            if target in visited:
                raise PointerLoop("compression pointer loop")
            visited.add(target)
            pos = target
            continue
        if length == 0:
            if end is None:
                end = pos + 1
            break
        _need(msg, pos + 1 + length)
        labels.append(msg[pos + 1:pos + 1 + length])
        pos += 1 + length
    return b".".join(labels) + b".", end


def _rdata(msg: bytes, rtype: int, start: int, length: int):
    data = msg[start:start + length]
    if rtype == 1 and length == 4:
        return str(ipaddress.IPv4Address(data)).encode()
    if rtype == 28 and length == 16:
        return str(ipaddress.IPv6Address(data)).encode()
    if rtype in (2, 5, 12):
        return read_name(msg, start)[0]
    return None


def parse_dns(msg: bytes) -> dict:
    """Header fields, every question and the answers present up to ANCOUNT."""
    _need(msg, 12)
    dns_id, flags, qdcount, ancount = struct.unpack_from("!HHHH", msg, 0)
    pos = 12
    questions = []
    for _ in range(qdcount):
        name, pos = read_name(msg, pos)
        _need(msg, pos + 4)
        qtype = struct.unpack_from("!H", msg, pos)[0]
        pos += 4
        questions.append({"name": name, "type_code": qtype})
    answers = []
    for _ in range(ancount):
        if pos == len(msg):
            break
        name, pos = read_name(msg, pos)
        _need(msg, pos + 10)
        rtype, _cls, _ttl, rdlen = struct.unpack_from("!HHIH", msg, pos)
        pos += 10
        _need(msg, pos + rdlen)
        answers.append({"name": name, "type_code": rtype, "data": _rdata(msg, rtype, pos, rdlen)})
        pos += rdlen
    return {
        "dns_id": dns_id, "qr": flags >> 15, "opcode": (flags >> 11) & 0xF, "rcode": flags & 0xF,
        "ancount": ancount, "questions": questions, "answer_rrs": answers,
    }


def _link_payload(link_type: int, frame: bytes) -> tuple[int | None, int]:
    """(ethertype, offset of the network header)."""
    if link_type == LINK_ETHERNET:
        _need(frame, 14)
        ethertype = struct.unpack_from("!H", frame, 12)[0]
        off = 14
        if ethertype == ETH_VLAN:
            _need(frame, 18)
            ethertype = struct.unpack_from("!H", frame, 16)[0]
            off = 18
        return ethertype, off
    if link_type == LINK_LINUX_SLL:
        _need(frame, 16)
        return struct.unpack_from("!H", frame, 14)[0], 16
    return None, 0


def decode_frame(link_type: int, frame: bytes) -> dict:
    """One frame → the packet columns after ``interface`` (absent layers are None), in plain Python."""
    out = {"ip_version": None, "src_ip": None, "dst_ip": None, "transport": None,
           "src_port": None, "dst_port": None, "has_dns": False, "dns_id": None, "qr": None,
           "opcode": None, "rcode": None, "ancount": None, "questions": None,
           "answer_rrs": None, "decode_error": None}
    try:
        ethertype, off = _link_payload(link_type, frame)
        if ethertype == ETH_IPV4:
            _need(frame, off + 20)
            ihl = (frame[off] & 0x0F) * 4
            total = struct.unpack_from("!H", frame, off + 2)[0]
            if ihl < 20:
                raise Truncated("IPv4 header length below 20")
            _need(frame, off + max(ihl, total))
            proto = frame[off + 9]
            out.update(ip_version=4, src_ip=str(ipaddress.IPv4Address(frame[off + 12:off + 16])),
                       dst_ip=str(ipaddress.IPv4Address(frame[off + 16:off + 20])))
            l4, l4_end = off + ihl, off + total
        elif ethertype == ETH_IPV6:
            _need(frame, off + 40)
            plen = struct.unpack_from("!H", frame, off + 4)[0]
            _need(frame, off + 40 + plen)
            proto = frame[off + 6]
            out.update(ip_version=6, src_ip=str(ipaddress.IPv6Address(frame[off + 8:off + 24])),
                       dst_ip=str(ipaddress.IPv6Address(frame[off + 24:off + 40])))
            l4, l4_end = off + 40, off + 40 + plen
        else:
            return out
        out["transport"] = TRANSPORTS.get(proto, "OTHER")
        segment = frame[l4:l4_end]
        if proto == 17:
            _need(segment, 8)
            sport, dport, ulen = struct.unpack_from("!HHH", segment, 0)
            _need(segment, ulen)
            payload = segment[8:ulen]
        elif proto == 6:
            _need(segment, 20)
            sport, dport = struct.unpack_from("!HH", segment, 0)
            data_off = (segment[12] >> 4) * 4
            _need(segment, data_off)
            payload = segment[data_off:]
        else:
            return out
        out.update(src_port=sport, dst_port=dport)
        if sport not in DNS_PORTS and dport not in DNS_PORTS:
            return out
        if proto == 6 and payload:
            _need(payload, 2)
            mlen = struct.unpack_from("!H", payload, 0)[0]
            _need(payload, 2 + mlen)
            payload = payload[2:2 + mlen]
        if not payload:
            return out
        out.update(parse_dns(payload))
        out["has_dns"] = True
        return out
    except (Truncated, PointerLoop, struct.error, ValueError) as exc:
        kind = "compression loop" if isinstance(exc, PointerLoop) else "truncated"
        blank = {k: None for k in out}
        blank["decode_error"] = f"{kind}: {exc}"
        return blank


# ---------------------------------------------------------------- the distributed job
#
# Link, IP and transport headers are read with built-in byte expressions on
# the JVM (codegen, no Python). Only the DNS payloads of frames on port 53 or
# 5353 (and the 32 address bytes of IPv6 frames, for RFC 5952 text) go to the
# Python helper, inside mapInArrow; every other frame passes through Arrow
# untouched.

def _u8(hexed, off):
    return F.conv(hexed.substr(off * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _u16(hexed, off):
    return F.conv(hexed.substr(off * 2 + 1, F.lit(4)), 16, 10).cast("int")


def _transport_name(proto):
    expr = None
    for code, name in TRANSPORTS.items():
        expr = F.when(proto == code, F.lit(name)) if expr is None else expr.when(proto == code, F.lit(name))
    return expr.otherwise(F.lit("OTHER"))


def header_columns(frames: DataFrame, passthrough: tuple = ()) -> DataFrame:
    """Native decode of link, network and transport headers.

    Adds ip_version, src_ip/dst_ip (IPv4 text; IPv6 as raw bytes in
    _v6src/_v6dst), transport, ports, _payload (the DNS message bytes, TCP
    length prefix removed, for frames on a DNS port) and _header_error, plus
    the requested pass-through columns (_link_type, _frame_length, _frame).
    """
    h = F.hex(F.col("frame"))
    n = F.octet_length(F.col("frame"))
    link = F.col("link_type")
    eth_type = _u16(h, F.lit(12))
    vlan = (link == LINK_ETHERNET) & (eth_type == ETH_VLAN)
    l3 = (F.when(link == LINK_ETHERNET, F.when(vlan, F.lit(18)).otherwise(F.lit(14)))
          .when(link == LINK_LINUX_SLL, F.lit(16)))
    ethertype = (F.when(link == LINK_ETHERNET, F.when(vlan, _u16(h, F.lit(16))).otherwise(eth_type))
                 .when(link == LINK_LINUX_SLL, _u16(h, F.lit(14))))
    link_short = ((link == LINK_ETHERNET) & (n < 14)) | (vlan & (n < 18)) | ((link == LINK_LINUX_SLL) & (n < 16))
    stage1 = frames.select(
        "packet_id", "ts", "interface", "link_type", "frame", h.alias("_h"), n.alias("_n"),
        F.when(link_short, F.lit(None)).otherwise(l3).alias("_l3"),
        F.when(link_short, F.lit(None)).otherwise(ethertype).alias("_et"),
        link_short.alias("_link_short"))

    h, n, l3, et = F.col("_h"), F.col("_n"), F.col("_l3"), F.col("_et")
    is4, is6 = et == ETH_IPV4, et == ETH_IPV6
    ihl = F.pmod(_u8(h, l3), F.lit(16)) * 4
    total4 = _u16(h, l3 + 2)
    plen6 = _u16(h, l3 + 4)
    ip_short = (F.when(is4, (n < l3 + 20) | (ihl < 20) | (n < l3 + F.greatest(ihl, total4)))
                .when(is6, (n < l3 + 40) | (n < l3 + 40 + plen6)).otherwise(F.lit(False)))

    def quad(off):
        return F.concat_ws(".", *[_u8(h, off + i).cast("string") for i in range(4)])

    stage2 = stage1.select(
        "*",
        F.when(is4, F.lit(4)).when(is6, F.lit(6)).alias("ip_version"),
        F.when(is4, _u8(h, l3 + 9)).when(is6, _u8(h, l3 + 6)).alias("_proto"),
        F.when(is4, quad(l3 + 12)).alias("_v4src"), F.when(is4, quad(l3 + 16)).alias("_v4dst"),
        F.when(is6, F.col("frame").substr(l3 + 9, F.lit(16))).alias("_v6src"),
        F.when(is6, F.col("frame").substr(l3 + 25, F.lit(16))).alias("_v6dst"),
        F.when(is4, l3 + ihl).when(is6, l3 + 40).alias("_l4"),
        F.when(is4, l3 + total4).when(is6, l3 + 40 + plen6).alias("_l4end"),
        F.coalesce(ip_short, F.lit(False)).alias("_ip_short"))

    proto, l4, l4end = F.col("_proto"), F.col("_l4"), F.col("_l4end")
    seglen = l4end - l4
    udp, tcp = proto == 17, proto == 6
    ulen = _u16(h, l4 + 4)
    data_off = F.floor(_u8(h, l4 + 12) / 16).cast("int") * 4
    l4_short = (F.when(udp, (seglen < 8) | (ulen > seglen))
                .when(tcp, (seglen < 20) | (data_off > seglen)).otherwise(F.lit(False)))
    pay_start = F.when(udp, l4 + 8).when(tcp, l4 + data_off)
    pay_end = F.when(udp, l4 + F.greatest(ulen, F.lit(8))).when(tcp, l4end)
    stage3 = stage2.select(
        "*",
        F.when(udp | tcp, _u16(h, l4)).alias("src_port"),
        F.when(udp | tcp, _u16(h, l4 + 2)).alias("dst_port"),
        F.coalesce(l4_short, F.lit(False)).alias("_l4_short"),
        pay_start.alias("_ps"), (pay_end - pay_start).alias("_pl"))

    ps, pl = F.col("_ps"), F.col("_pl")
    dns_port = F.col("src_port").isin(*DNS_PORTS) | F.col("dst_port").isin(*DNS_PORTS)
    mlen = _u16(h, ps)
    tcp_short = tcp & (pl > 0) & ((pl < 2) | (pl < mlen + 2))
    payload = (F.when(tcp, F.col("frame").substr(ps + 3, mlen))
               .otherwise(F.col("frame").substr(ps + 1, pl)))
    scanned = ~F.col("_link_short") & ~F.col("_ip_short") & ~F.col("_l4_short")
    with_dns = F.coalesce(scanned & (udp | tcp) & dns_port & (pl > 0), F.lit(False))
    short = F.col("_link_short") | F.col("_ip_short") | F.col("_l4_short") | F.coalesce(
        with_dns & tcp_short, F.lit(False))
    extras = {"link_type": F.col("link_type"), "frame_length": F.col("_n"), "frame": F.col("frame")}
    return stage3.select(
        *[extras[n].alias(f"_{n}") for n in passthrough],
        "packet_id", "ts", "interface", "ip_version",
        F.col("_v4src").alias("src_ip"), F.col("_v4dst").alias("dst_ip"), "_v6src", "_v6dst",
        F.when(F.col("ip_version").isNotNull(), _transport_name(proto)).alias("transport"),
        "src_port", "dst_port",
        F.when(with_dns & ~short, payload).alias("_payload"),
        F.when(short, F.lit("truncated: frame shorter than its headers declare")).alias("_header_error"))


_DNS_FIELDS = ["dns_id", "qr", "opcode", "rcode", "ancount", "questions", "answer_rrs"]
_OUT_ARROW = pa.schema([
    pa.field("packet_id", pa.int64()), pa.field("ts", pa.timestamp("us", tz="UTC")),
    pa.field("interface", pa.string()), pa.field("ip_version", pa.int32()),
    pa.field("src_ip", pa.string()), pa.field("dst_ip", pa.string()),
    pa.field("transport", pa.string()), pa.field("src_port", pa.int32()),
    pa.field("dst_port", pa.int32()), pa.field("has_dns", pa.bool_()),
    pa.field("dns_id", pa.int32()), pa.field("qr", pa.int32()), pa.field("opcode", pa.int32()),
    pa.field("rcode", pa.int32()), pa.field("ancount", pa.int32()),
    pa.field("questions", pa.list_(pa.struct([("name", pa.binary()), ("type_code", pa.int32())]))),
    pa.field("answer_rrs", pa.list_(pa.struct([("name", pa.binary()), ("type_code", pa.int32()),
                                               ("data", pa.binary())]))),
    pa.field("decode_error", pa.string()),
])


def _dns_batches(batches, passthrough=()):
    for batch in batches:
        size = batch.num_rows
        payloads = batch.column("_payload").to_pylist()
        v6src = batch.column("_v6src").to_pylist()
        v6dst = batch.column("_v6dst").to_pylist()
        header_err = batch.column("_header_error").to_pylist()
        src = batch.column("src_ip").to_pylist()
        dst = batch.column("dst_ip").to_pylist()
        cols = {k: [None] * size for k in _DNS_FIELDS}
        has_dns = [False] * size
        errors = list(header_err)
        for i in range(size):
            if v6src[i] is not None and errors[i] is None:
                src[i] = str(ipaddress.IPv6Address(bytes(v6src[i])))
                dst[i] = str(ipaddress.IPv6Address(bytes(v6dst[i])))
            if not payloads[i] or errors[i] is not None:
                continue
            try:
                parsed = parse_dns(bytes(payloads[i]))
            except (Truncated, PointerLoop, struct.error, ValueError) as exc:
                kind = "compression loop" if isinstance(exc, PointerLoop) else "truncated"
                errors[i] = f"{kind}: {exc}"
                continue
            for k in _DNS_FIELDS:
                cols[k][i] = parsed[k]
            has_dns[i] = True
        failed = pa.array([e is not None for e in errors])
        ok = pc.invert(failed)

        def keep(arr):
            return pc.if_else(ok, arr, pa.nulls(size, arr.type))

        arrays = [
            batch.column("packet_id"), batch.column("ts").cast(pa.timestamp("us", tz="UTC")),
            batch.column("interface"), keep(batch.column("ip_version")),
            keep(pa.array(src, pa.string())), keep(pa.array(dst, pa.string())),
            keep(batch.column("transport")), keep(batch.column("src_port")), keep(batch.column("dst_port")),
            keep(pa.array(has_dns, pa.bool_())),
        ] + [keep(pa.array(cols[k], type=_OUT_ARROW.field(k).type)) for k in _DNS_FIELDS] + [
            pa.array(errors, pa.string())]
        names = list(_OUT_ARROW.names)
        for name in passthrough:
            col = batch.column(f"_{name}")
            if name == "frame":
                # Frame bytes travel on only for rows that failed, for quarantine.
                col = pc.if_else(failed, col, pa.nulls(size, col.type))
            arrays.append(col)
            names.append(name)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


_PASSTHROUGH = {
    "link_type": T.StructField("link_type", T.IntegerType()),
    "frame_length": T.StructField("frame_length", T.IntegerType()),
    "frame": T.StructField("frame", T.BinaryType()),
}


def decode_with(frames: DataFrame, passthrough: tuple = ()) -> DataFrame:
    """decode_packets plus pass-through columns of the frame: any of
    link_type, frame_length and frame (the bytes, kept only for frames that
    failed to decode). Keeping them on the decoded rows avoids joining the
    frames back by packet_id, a shuffle of the largest table."""
    schema = T.StructType(PACKETS.fields + [_PASSTHROUGH[n] for n in passthrough])
    return header_columns(frames, passthrough).mapInArrow(lambda it: _dns_batches(it, passthrough), schema)


def decode_packets(frames: DataFrame) -> DataFrame:
    """One packet row per frame (packets schema), never failing on a bad frame.

    Equivalent to ``decode_frame`` on every frame: headers are decoded with
    Spark expressions and the Python helper parses DNS payloads only.
    """
    return decode_with(frames)


def decode_failures(frames: DataFrame) -> DataFrame:
    """Frames that cannot be decoded, with frame_length and the reason (no join back to the frames)."""
    return decode_with(frames, ("link_type", "frame_length")).filter(F.col("decode_error").isNotNull()).select(
        "packet_id", "ts", "interface", "link_type", "frame_length", "decode_error")
