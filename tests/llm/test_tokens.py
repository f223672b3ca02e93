import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dnslens.llm import packing, word_ids


def in_folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_odd_words_equal_the_library():
    path = in_folder("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        words = word_ids.WordIds(f.read())
    library, draw = Tokenizer.from_file(path), random.Random(1)
    for _ in range(20_000):
        word = "".join(draw.choices("aeixystTSİßéñªº²¼×1_", k=draw.randint(0, 5)) + draw.choices("'.,&!<|>*_-s", k=draw.randint(0, 4)))
        assert np.frombuffer(words.encode(word), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_windows_hold_the_wanted_proportions():
    packer = packing.Packer({"a": 0.6, "b": 0.3, "c": 0.1}, 0)
    for source, n in (("a", 600_000), ("b", 300_000), ("c", 100_000)):
        packer.queues[source].add(1, 0, bytes(4 * n), n)
    seen = Counter()
    for window in range(1, 200):
        for piece in packer.sequence(4096):
            seen[piece[1]] += piece[4]
        for source, share in packer.shares.items():
            assert abs(seen[source] - share * 4096 * window) <= 2 * packing.LEAST_PIECE


def test_remembered_words_are_bounded_with_their_parts(monkeypatch):
    monkeypatch.setattr(word_ids, "MOST_WORDS", 20)
    with open(in_folder("word_bpe_49k.json"), encoding="utf-8") as f:
        words = word_ids.WordIds(f.read())
    for i in range(200):
        words.encode(f"word{i}-part{i}, again")
        assert len(words) + len(words.older) <= 40


def test_texts_leave_their_arrow_batch_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(packing, "TEXTS_AT_ONCE", 2)
    rows = [(1, "a", "x"), (None, None, None), (3, "b", "")]
    batch = pa.RecordBatch.from_pylist([dict(zip(("doc_id", "source", "text"), r)) for r in rows])
    assert list(packing._texts(iter([batch, batch]))) == rows * 2
