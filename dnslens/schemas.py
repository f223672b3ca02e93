"""Explicit schemas of the tables dnslens reads and writes."""

from pyspark.sql import types as T

QUESTION = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("type_code", T.IntegerType()),
])

ANSWER = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("type_code", T.IntegerType()),
    T.StructField("data", T.StringType()),
])

QUERIES = T.ArrayType(QUESTION)
ANSWERS = T.ArrayType(ANSWER)

# Raw link-layer frames, one per captured packet.
FRAMES = T.StructType([
    T.StructField("packet_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("interface", T.StringType()),
    T.StructField("link_type", T.IntegerType(), False),
    T.StructField("frame", T.BinaryType(), False),
])

# Decoded packet headers and DNS sections, before admission.
PACKETS = T.StructType([
    T.StructField("packet_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("interface", T.StringType()),
    T.StructField("ip_version", T.IntegerType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("transport", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("has_dns", T.BooleanType()),
    T.StructField("dns_id", T.IntegerType()),
    T.StructField("qr", T.IntegerType()),
    T.StructField("opcode", T.IntegerType()),
    T.StructField("rcode", T.IntegerType()),
    T.StructField("ancount", T.IntegerType()),
    T.StructField("questions", T.ArrayType(T.StructType([
        T.StructField("name", T.BinaryType()),
        T.StructField("type_code", T.IntegerType()),
    ]))),
    T.StructField("answer_rrs", T.ArrayType(T.StructType([
        T.StructField("name", T.BinaryType()),
        T.StructField("type_code", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]))),
    T.StructField("decode_error", T.StringType()),
])

# The typed DNS event; only rcode may be null.
EVENTS = T.StructType([
    T.StructField("packet_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("is_query", T.BooleanType()),
    T.StructField("is_response", T.BooleanType()),
    T.StructField("domain", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("record_type_code", T.IntegerType()),
    T.StructField("dns_id", T.IntegerType()),
    T.StructField("opcode", T.IntegerType()),
    T.StructField("rcode", T.IntegerType()),
    T.StructField("queries", QUERIES),
    T.StructField("answers", ANSWERS),
])

EVENT_COLUMNS = [f.name for f in EVENTS.fields]

# The flat fourteen-column archive layout.
FLAT_ROWS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("is_query", T.IntegerType()),
    T.StructField("is_response", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("record_type_code", T.IntegerType()),
    T.StructField("dns_id", T.IntegerType()),
    T.StructField("opcode", T.IntegerType()),
    T.StructField("rcode", T.IntegerType()),
    T.StructField("queries", T.StringType()),
    T.StructField("answers", T.StringType()),
])

FLAT_COLUMNS = [f.name for f in FLAT_ROWS.fields]

# Write log of the recent-event store: one JSON document per write.
EVENT_LOG = T.StructType([
    T.StructField("write_seq", T.LongType(), False),
    T.StructField("entry_key", T.StringType(), False),
    T.StructField("flushed_at", T.TimestampType(), False),
    T.StructField("doc", T.StringType()),
])

# Fields of a stored event document, all optional at parse time.
EVENT_DOC = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("packet_id", T.LongType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("is_query", T.BooleanType()),
    T.StructField("is_response", T.BooleanType()),
    T.StructField("domain", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("record_type_code", T.IntegerType()),
    T.StructField("dns_id", T.IntegerType()),
    T.StructField("opcode", T.IntegerType()),
    T.StructField("rcode", T.IntegerType()),
    T.StructField("queries", QUERIES),
    T.StructField("answers", ANSWERS),
])

# Counter tables: one row per dimension and key.
COUNTERS = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
])
