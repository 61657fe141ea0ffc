"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds those of its
letters (each permuted by its place, then multiplied), a text's vector bundles (adds) those of
its n-grams, and a language's prototype bundles the vectors of labelled texts. A document gets
the language whose prototype has the largest cosine with its vector.

Profiles are learned from a bounded sample of labelled documents; every document is then
compared with them, over its whole text. A text that is missing or has no letter gets ``und``
and score 0, as does every text if nothing was labelled. Ties go to the first language in code
point order. Repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import slices

UNDETERMINED = "und"
DIMENSIONS = 512
GRAM = 3

#: Labelled documents of each language that the profiles are learned from, on average.
SAMPLE = 2000

_SLOTS = 64  # 0: no letter; 1 to 26: a to z; the rest is shared by all other letters
_PIECE_CHARS = 250_000


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    """The slot of every code point."""
    slots = np.zeros(0x110000, "u1")
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    slots[letters] = 27 + (letters * 2654435761 % 2**32 >> 8) % (_SLOTS - 27)
    slots[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return slots


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """The vector of each slot at each place of an n-gram: one permutation a place."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], "i1"), (_SLOTS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in range(GRAM)])


def _letters(text: str | None) -> np.ndarray:
    """The slots of a text's letters; any run of other characters is one blank."""
    text = (text or "").lower()
    slots = np.concatenate([np.zeros(1, "u1"), *[
        _letter_slots()[np.frombuffer(text[at:at + _PIECE_CHARS].encode("utf-32-le"), "<u4")]
        for at in range(0, len(text), _PIECE_CHARS)], np.zeros(1, "u1")])
    if not slots.any():
        return np.empty(0, "u1")
    return slots[(slots > 0) | np.concatenate([[True], slots[:-1] > 0])]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vectors of texts; zero for texts without letters."""
    letters = [_letters(t) for t in texts]
    bundles = np.zeros((len(texts), DIMENSIONS))
    for at in range(0, max(map(len, letters), default=0), _PIECE_CHARS):
        bundles += _bundle([part[at:at + _PIECE_CHARS + GRAM - 1].astype("i8") for part in letters])
    return (bundles / np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9)).astype("f4")


def _bundle(letters: list[np.ndarray]) -> np.ndarray:
    """The sum of the vectors of each text's n-grams."""
    grams = [sum(part[i:len(part) - GRAM + 1 + i] * _SLOTS ** (GRAM - 1 - i) for i in range(GRAM))
             if len(part) >= GRAM else part[:0] for part in letters]
    rows = np.repeat(np.arange(len(letters)), [len(g) for g in grams])
    pairs, counts = np.unique(rows * _SLOTS**GRAM + np.concatenate(grams), return_counts=True)
    known, columns = np.unique(pairs % _SLOTS**GRAM, return_inverse=True)
    table = np.zeros((len(letters), len(known)), "f4")
    table[pairs // _SLOTS**GRAM, columns] = counts
    vectors = np.ones((len(known), DIMENSIONS), "i1")
    for place in range(GRAM):
        vectors *= _letter_vectors()[place][known // _SLOTS ** (GRAM - 1 - place) % _SLOTS]
    return table @ vectors.astype("f4")


def _pieces(texts: list[str | None]):
    """Parts of a list of texts with a bounded number of characters, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _PIECE_CHARS:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


@dataclass
class LanguageProfiles:
    """Learned languages and their unit prototypes."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        vectors = text_vectors(texts)
        found = vectors.any(axis=1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = vectors @ self.prototypes.T
        best = cosines.argmax(axis=1)
        names = [self.languages[b] if f else UNDETERMINED for b, f in zip(best, found, strict=True)]
        return names, np.where(found, np.clip(cosines.max(axis=1), 0, 1), 0).astype("f8")

    def column(self, text: Column) -> Column:
        """``struct<lang, score>`` of a text column."""

        @F.pandas_udf("lang string, score double")
        def language(column: pd.Series) -> pd.DataFrame:
            parts = [self.predict(p) for p in _pieces(column.where(column.notna(), None).tolist())]
            return pd.DataFrame({"lang": [n for names, _ in parts for n in names],
                                 "score": np.concatenate([s for _, s in parts]) if parts else np.empty(0)})

        return language(text)


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE) -> LanguageProfiles:
    """Profiles from the columns ``text`` and ``lang`` of labelled documents, of which about
    ``sample`` for each language are used, chosen by a hash of their text; copies count once."""
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("count"))  # one row a language
    chance = (F.xxhash64("text").bitwiseAND((1 << 52) - 1) / float(1 << 52))
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(chance * F.col("count") < sample).select("lang", "text").distinct()

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, _PIECE_CHARS):
            vectors = np.rint(text_vectors(batch.column(1).to_pylist()) * 1e6).astype("i8")  # whole numbers add up alike in any order
            for lang, vector in zip(batch.column(0).to_pylist(), vectors, strict=True):
                sums[lang] = sums.get(lang, 0) + vector
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int64()), pa.array(total)],
                                             names=["lang", "place", "total"])

    totals = (chosen.mapInArrow(bundle, "lang string, place long, total long")
              .groupBy("lang", "place").agg(F.sum("total").alias("total")).collect())  # DIMENSIONS rows a language
    languages = sorted({r["lang"] for r in totals})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in totals:
        prototypes[languages.index(r["lang"]), r["place"]] = r["total"]
    return LanguageProfiles(languages, (prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)).astype("f4"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
