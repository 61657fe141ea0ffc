"""Byte-pair encoding and decoding of documents with a given vocabulary.

The vocabulary is a ``tokenizers`` JSON file of the kind that lower-cases text, drops white
space and marks word ends. Encoding merges the symbols of a word along a doubly linked
list: a priority queue yields the pair of lowest merge rank, leftmost first, and entries
whose symbols have changed since they were queued are skipped. Decoding joins the
vocabulary strings of the ids. Each distinct word is merged once and then looked up, so the
cost of ordinary text is one lookup a word.

Results: a missing or empty text has no ids and decodes to an empty string; special tokens
spelled out in a text get their own id; repeated rows are encoded like any other row; other
columns are ignored.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.tables import slices, whole_text

SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"

#: Bytes of distinct words and their ids that one Python worker remembers before it starts afresh.
REMEMBERED = 64 << 20

_ENTRY = 200  # what a remembered word takes beside its characters and ids

# Separators that str.split() knows but the vocabulary's own notion of white space does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\s+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the rest for code points from 256."""
    symbols, spare = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            symbols.append(chr(byte))
        else:
            symbols.append(chr(spare))
            spare += 1
    return symbols


class _Memo(dict):
    """A dictionary that computes missing values and empties itself when it is full."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.size = compute, 0

    def __missing__(self, key):
        value = self.compute(key)
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        self.size += _ENTRY + len(key) + len(value)
        self[key] = value
        return value


class WordBpe:
    """Encoder and decoder of one vocabulary file; ids are 32-bit little-endian bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = dict(model["vocab"])
        self.size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.suffix = model["end_of_word_suffix"] or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {}
        for rank, (left, right) in enumerate(merges):
            self.merges.setdefault(vocab[left] * self.size + vocab[right], (rank, vocab[left + right]))
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + self.suffix] for s in symbols]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        self.strings = {i: s for s, i in (*vocab.items(), *self.specials.items())}
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.word_ids = _Memo(self._word)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a list of symbol ids, lowest rank first, then leftmost."""
        n, size, find = len(ids), self.size, self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A queue entry is the rank of a merge and, in the low 32 bits, its left symbol's place.
        queue = [found[0] << 32 | i for i in range(n - 1) if (found := find(ids[i] * size + ids[i + 1]))]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n:
                continue
            found = find(ids[i] * size + ids[j])
            if not found or found[0] != entry >> 32:
                continue  # one of the two symbols has changed since
            merged = found[1]
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := find(merged * size + ids[k]):
                    heappush(queue, found[0] << 32 | i)
            if (p := before[i]) >= 0 and (found := find(ids[p] * size + merged)):
                heappush(queue, found[0] << 32 | p)
        return [i for i in ids if i >= 0]

    def _merged(self, part: str) -> bytes:
        data = part.encode()
        ids = [self.inner[b] for b in data[:-1]]
        ids.append(self.last[data[-1]])
        return np.array(self.merge(ids), "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        parts = [word] if word.isalpha() else self.parts.findall(word)
        return self._merged(word) if parts == [word] else b"".join([self.word_ids[p] for p in parts])

    def words(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        # Letters are lowered one by one: a final sigma has no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = _SPACES.split(text) if _NOT_SPACE.search(text) else text.split()
        return b"".join(map(self.word_ids.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text, special tokens included."""
        if self.special is None or not self.special.search(text):
            return self.words(text)
        return b"".join([self.specials[piece].to_bytes(4, "little") if i % 2 else self.words(piece)
                         for i, piece in enumerate(self.special.split(text))])

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, joined."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordBpe:
    """The encoder of a file, loaded once for each Python worker."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = True) -> DataFrame:
    """Ids and decoded text of every whole document; columns as in :data:`SCHEMA`, without the
    text unless ``decode`` is set.

    ``tokenizer_file`` must be readable on every executor under the same path.
    """
    schema = SCHEMA if decode else SCHEMA.removesuffix(", decoded string")

    def encode(batches):
        bpe = vocabulary(tokenizer_file)
        for batch in slices(batches, 1 << 20):
            ids = [bpe.encode(text) for text in batch.column(1).to_pylist()]
            columns = {"doc_id": batch.column(0), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                       "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array([bpe.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(encode, schema)
