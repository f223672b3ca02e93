import numpy as np
import pytest

from dnslens.llm import mixing

SPACE = " \t\n\x0b\x0c\r"


def words(text):
    for c in SPACE:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def test_targets():
    assert mixing.targets([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.targets([1, 0, 1000], [3, 1, 2], 1501.5) == pytest.approx([2, 0, 1499.5])
    assert mixing.targets([], [], 0) == []


def test_quotas_are_kept_by_the_tree():
    split = mixing.split_quotas([50, 0, 7, 300], 9, np.random.default_rng(1))
    assert split.sum(axis=0).tolist() == [50, 0, 7, 300]
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 2
