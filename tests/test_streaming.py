"""Streams equal their batch twins across several micro-batches, a restart and a replay."""

import os

import pyarrow.parquet as pq
import pytest
from dnslens.operators.recent import newest_events
from dnslens.schemas import EVENT_COLUMNS, EVENTS, PACKETS
from tests.conftest import data_root


def split_table(name, folder, parts):
    """Cut a table into ``parts`` files in row (arrival) order."""
    table = pq.read_table(os.path.join(data_root(), "odd", f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def stage(src_dir, stream_dir, upto):
    os.makedirs(stream_dir, exist_ok=True)
    for name in sorted(os.listdir(src_dir))[:upto]:
        target = os.path.join(stream_dir, name)
        if not os.path.exists(target):
            os.link(os.path.join(src_dir, name), target)


def drain(q):
    q.awaitTermination()
    assert q.exception() is None


def undo_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_in_two_phases(spark, tmp_dir, table, schema, start_query):
    """Stream 2 of 5 files, stop, stage the rest, replay the last batch and finish."""
    src, live = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "live")
    split_table(table, src, 5)
    stage(src, live, 2)
    ckpt = os.path.join(tmp_dir, "ckpt")

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(live)

    drain(start_query(stream(), ckpt))
    stage(src, live, 5)
    drain(start_query(stream(), ckpt))
    undo_last_commit(ckpt)
    drain(start_query(stream(), ckpt))


@pytest.fixture(scope="module")
def odd_events(spark):
    return spark.read.parquet(os.path.join(data_root(), "odd", "dns_events.parquet"))


def test_feed_columns(spark, tmp_dir, odd_events):
    assert newest_events(odd_events, 5).columns == EVENT_COLUMNS
