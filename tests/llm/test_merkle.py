"""The manifest against trees that are built whole in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dnslens.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def path_of(levels, number):
    path = []
    for nodes in levels[:-1]:
        start = number // 16 * 16
        path.append(("".join(nodes[start:number]), "".join(nodes[number + 1:start + 16])))
        number //= 16
    return path


def leaf_of(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def by_hand(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text), leaf_of(r, r.received)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels_of([leaf for *_, leaf, _ in sorted(sources[name])]) for name in names]
    top = levels_of([tree[-1][0] for tree in trees])
    out = []
    for k, name in enumerate(names):
        for i, (known, doc_id, leaf, folded) in enumerate(sorted(sources[name])):
            path = path_of(trees[k], i) + path_of(top, k)
            for before, after in path:
                folded = digest(before + folded + after)
            proof = digest("".join(before + after for before, after in path))
            out.append((doc_id if known else None, leaf, trees[k][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("n", [4096, 4097, 9001])
def test_sources_of_several_segments(spark, n):
    docs = spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 500 != 0, "web").alias("source"), F.lit(5).cast("bigint").alias("n_chars"))
    docs = docs.withColumn("received", F.when(F.col("doc_id") == 4000, "other").otherwise(F.col("text")))
    found = merkle.audit_documents(docs, "received", keep_path=True)
    assert sorted((tuple(r)[:7] for r in found.collect()), key=repr) == by_hand(docs.collect())
    assert [r.doc_id for r in found.filter(~F.col("verified")).collect()] == [4000]
    some = found.filter("doc_id = 17").first()
    assert merkle.fold(some.leaf, [tuple(s) for s in some.path]) == some.root


def test_positions_are_those_of_the_log():
    for n in (1, 2, 15, 16, 17, 255, 256, 257, 4095, 4096):
        for whole in (True, False):
            height = merkle.segment_height(n, whole)
            leaves = [digest(str(i)) for i in range(n)]
            log = merkle.build_log(leaves, height)
            level = leaves
            for k in range(height + 1):
                assert [log[merkle.position(k, i, n, height)] for i in range(len(level))] == level
                level = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
