import random

import pytest

from dnslens.llm import near_duplicates
from dnslens.llm.components import connected_components


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1400)] + [(5, 5), (7000, 6000)]
    edges += [(rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)]
    rng.shuffle(edges)
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert dict(map(tuple, found)) == label and len(found) == len(label)


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.95):
        bands, size = near_duplicates.bands_for(threshold)
        assert 1 - (1 - threshold ** size) ** bands >= 0.999 and bands * size <= 320
