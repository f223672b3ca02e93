"""Stores that several runs and streams write to lose and repeat nothing."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dnslens.plans.ingest import capture_to_archive
from dnslens.schemas import EVENTS
from dnslens.sources import event_log, export
from dnslens.sources.frames import read_name
from tests.test_decode import ETH, IPV4, QUERY, UDP, pcap


def write(folder, name, first, n):
    """A capture file made up for the test."""
    os.makedirs(folder, exist_ok=True)
    content = pcap(1, [(1_766_000_000_000_000 + first + i, ETH + IPV4 + UDP + QUERY) for i in range(n)])
    with open(os.path.join(folder, name), "wb") as f:
        f.write(content)
    return content


def test_text_after_the_object_is_corrupt(spark):
    # Corrupt documents made up for the test.
    texts = ['{"a":1}', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", '{"a":1}]', '{"a":1}}', '{"a":', "", ' {"a":"}"} ']
    table = spark.createDataFrame([(t,) for t in texts], "doc string")
    assert [r[0] for r in table.select(event_log.is_one_object(F.col("doc"))).collect()] == [True] + [False] * 8 + [True]


def test_names_with_line_breaks_survive_the_export(spark, tmp_dir):
    names = ["a\nb", "\x00", "", "c\r\nd", "null"]
    counts = spark.createDataFrame([(n, 9 - i) for i, n in enumerate(names)], "domain string, count long")
    path = export.export_ranking_csv(counts, "domain", tmp_dir, "names", datetime(2026, 1, 1, tzinfo=timezone.utc))
    assert [r.domain for r in export.read_ranking_csv(spark, path, "domain").collect()] == names


def test_a_name_of_many_pointers_is_read():
    message, last = b"\x01a\x00", 0
    for _ in range(99):
        here = len(message)
        message += b"\x01a" + bytes([0xC0 | last >> 8, last & 0xFF])
        last = here
    assert read_name(message, last)[0] == b"a." * 100
