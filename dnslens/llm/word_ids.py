"""Token ids of whole texts, put together from remembered words."""

from __future__ import annotations

import json
import re
from string import punctuation

import numpy as np
import regex
from tokenizers import Tokenizer

# The normaliser and split of lower-casing tokenizers with word ends, for which single runs can be encoded alone.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN = re.compile("[\x21-\x7e\xa1-\xac\xae-ɏ]+")
# Words and runs remembered since the last time that many were; as many older ones are still at hand.
MOST_WORDS = 400_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte: itself, or the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {**{b: chr(b) for b in printable}, **{b: chr(256 + i) for i, b in enumerate(others)}}


class WordIds(dict):
    """The ids of a word, as little-endian 32-bit numbers, exactly as the tokenizer gives them.

    The tokenizer must drop white space and split at it, so that a text's ids are those of its words, one after another.
    Words of Latin letters are put together from runs of letters where the tokenizer is known to split them so; all other words, those
    that may hold special tokens among them, go to the tokenizer as they are. A run has the same ids as the word that it would be alone, so both
    share one memory. When it is full, words that have not come again since it was last full are forgotten.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        split = (steps[0].get("pattern") or {}).get("Regex") if steps[0].get("type") == "Split" else None
        if split is None or not steps[0].get("invert") or r"[^\s" not in split:
            raise ValueError("this tokenizer does not drop white space")
        names = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        known = split == _SPLIT and names == _NORMALIZERS and all("<|" in t["content"] for t in spec["added_tokens"])
        self.known, self.split = known, regex.compile(_SPLIT)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.as_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.older: dict[str, bytes] = {}

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(self) >= MOST_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _run(self, run: str) -> bytes:
        ids = self.get(run)
        if ids is None:
            ids = self.older.get(run)
            if ids is None:
                letters = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
                ids = b"".join([self.as_bytes[t.id] for t in self.model.tokenize(letters)])
            self._remember(run, ids)
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is not None:
            return self._remember(word, ids)
        if self.known and "<|" not in word and _LATIN.fullmatch(word):
            low = word.lower()
            core = low.rstrip(punctuation)
            # Most words are letters with signs after them, if any: at most two runs, which need no pattern to be found.
            runs = [core, low[len(core):]] if core.isalpha() else self.split.findall(low)
            ids = b"".join([self._run(run) for run in runs if run])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return self._remember(word, ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_held: dict[int, WordIds] = {}


def shared_word_ids(tokenizer_json: str) -> WordIds:
    """One WordIds per Python process, so that later tasks of a worker find the words of earlier ones."""
    key = hash(tokenizer_json)
    if key not in _held:
        _held.clear()
        _held[key] = WordIds(tokenizer_json)
    return _held[key]
