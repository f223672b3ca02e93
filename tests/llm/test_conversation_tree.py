"""The tree of shared beginnings against a plain count of all prefixes. All turns are made up."""

import random
from hashlib import sha256

import pytest

from dnslens.llm import conversation_tree as ct
from dnslens.llm.radix_tree import Node, insert

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, key string"


def made_up_turns(seed=5, n=150):
    rng = random.Random(seed)
    rows = []
    for conv in range(-3, n):
        opening = [("system", "be kind"), ("user", "hello")][:rng.choice([0, 1, 2, 2])]
        more = [(rng.choice(["user", None]), rng.choice(["a", "b", "", None, "é😀"])) for _ in range(rng.randrange(5))]
        turns = opening + more or [("user", "only one")]
        rows += [(conv, None if k == 0 else k, role, text, 1, "x") for k, (role, text) in enumerate(turns)]
    return rows + [(None, 1, "user", "no conversation", 1, "x")] + [(500, k, "user", f"turn {k}", 1, "x") for k in range(300)]


def by_prefixes(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        ends.setdefault(turns, []).append(conv)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    inner = {path[:-1] for path in members if path}
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        text = ",".join(map(str, sorted(ends.get(path, []))))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                    sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), sha256(text.encode()).hexdigest()))
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def conversations_of(rows):
    found = {}
    for conv, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        found[conv] = (*found.get(conv, ()), (role or "", text or ""))
    return found


@pytest.mark.parametrize("block_bits", [16, 3])
def test_equals_a_count_of_all_prefixes(spark, monkeypatch, block_bits):
    monkeypatch.setattr(ct, "BLOCK_BITS", block_bits)
    rows = made_up_turns()
    more = spark.createDataFrame([(700,), (701,), (3,), (None,)], "conv_id bigint")
    found = rows_of(ct.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), more))
    assert found == by_prefixes(conversations_of(rows) | {700: (), 701: ()})


def test_repeated_turn_numbers_keep_all_turns(spark):
    rows = [(1, 1, "user", "x", 1, "x"), (1, 1, "user", "y", 1, "x"), (1, 1, "user", "x", 1, "x")]
    assert [r[1] for r in rows_of(ct.conversation_tree(spark.createDataFrame(rows, SCHEMA)))] == [0, 1, 2, 3]


def test_without_conversations_there_is_no_node(spark):
    assert ct.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nodes_grow_into_tables():
    root, keys = Node(b"", b""), [bytes([a, b]) for a in range(256) for b in (0, 7)] + [bytes([9])]
    random.Random(1).shuffle(keys)
    for key in keys:
        insert(root, key, key)
    assert root.bytes is None and len(list(root)) == 256
    assert root.child(9).value == b"\x09" and root.child(9).child(7).value == b"\x09\x07" and root.child(8).child(3) is None
