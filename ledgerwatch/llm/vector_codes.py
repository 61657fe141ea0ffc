"""Short codes for embedding vectors: each vector is cut into equal parts, and each part is
replaced by the index of the nearest entry in that part's codebook.

Components are scaled to integers, so that codebooks and codes are the same on every run and
cluster. Codebooks start from the vectors of smallest id and are moved to the mean of their
parts a fixed number of times; only sums and counts of entries, bounded by the codebook's size,
reach the driver. The nearest entry is found by equal-average search: entries are ordered by the
sum of their components, and the search moves outwards from the part's own sum. An entry whose
sum differs by ``g`` is at least ``g * g / width`` away, so a direction ends as soon as that is
more than the best distance so far; equally distant entries are still met, and the lower
index wins.

Results: vectors that are missing or hold missing or non-finite components are left out;
shorter ones count as zero in the components that they lack, as do the last components where
the length is no multiple of the number of parts; components too large for exact distances in
64 bits are taken as the largest that are not; repeated rows each get their code; an empty table
gives no codes; other columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.llm.tables import slices

#: A component is scaled by this and rounded down.
SCALE = 1024

_ROWS = 4096  # vectors searched together


def usable(vectors: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vectors, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def quantize(vectors: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Integer components of vectors, as ``(part, vector, position)``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    limit = isqrt((1 << 60) // max(width, 1)) // 2
    values = np.asarray(vectors.flatten(), np.float64) * SCALE
    whole = np.floor(np.clip(values, -limit, limit)).astype(np.int64)
    full = np.zeros((len(lengths), parts * width), np.int64)
    full[np.arange(parts * width) < lengths[:, None]] = whole
    return np.ascontiguousarray(full.reshape(len(lengths), parts, width).swapaxes(0, 1))


@dataclass
class Codebook:
    """The entries of one part, one in each row."""

    entries: np.ndarray

    def __post_init__(self):
        sums = self.entries.sum(1)
        self.order = np.argsort(sums, kind="stable")
        self.sums, self.sorted = sums[self.order], self.entries[self.order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry to every vector, and its squared distance."""
        found = [self._search(vectors[i:i + _ROWS]) for i in range(0, len(vectors), _ROWS)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, width = vectors.shape
        own = vectors.sum(1)
        best, code = np.full(size, np.iinfo(np.int64).max), np.full(size, len(self.order))
        above = np.searchsorted(self.sums, own)
        # Vectors whose search still goes on upwards and downwards, with their next places.
        going = {1: (np.arange(size), above), -1: (np.arange(size), above - 1)}
        while any(len(rows) for rows, _ in going.values()):
            for step, (rows, places) in going.items():
                inside = (places >= 0) & (places < len(self.order))
                rows, places = rows[inside], places[inside]
                gap = (self.sums[places] - own[rows]).astype(float)
                # In doubles, with room for rounding: at worst, an entry too many is compared.
                near = gap * gap / max(width, 1) <= best[rows] * (1 + 1e-9)
                rows, places = rows[near], places[near]
                apart = self.sorted[places] - vectors[rows]
                distance, index = np.einsum("ij,ij->i", apart, apart), self.order[places]
                better = (distance < best[rows]) | (distance == best[rows]) & (index < code[rows])
                best[rows[better]], code[rows[better]] = distance[better], index[better]
                going[step] = rows, places + step
        return code, best


def _entry_sums(vectors: DataFrame, column: str, books: list[Codebook], width: int) -> dict[int, int]:
    """For every entry, the components of its parts added up, and their number. A place in the
    result is that of a component, one more than ``width`` for each entry."""

    def add(batches):
        sums = [np.zeros((len(b.entries), width + 1), np.int64) for b in books]
        for batch in slices(batches):
            for total, book, part in zip(sums, books, quantize(batch.column(0), len(books), width), strict=True):
                codes, _ = book.nearest(part)
                np.add.at(total, codes, np.column_stack([part, np.ones(len(part), np.int64)]))
        totals = np.concatenate([s.ravel() for s in sums])
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals[places])], names=["place", "total"])

    found = vectors.select(column).mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    return {r.place: r.total for r in found.collect()}


def learn_codebooks(vectors: DataFrame, id_column: str, column: str, parts: int = 4, entries: int = 256,
                    rounds: int = 4) -> list[Codebook]:
    """The codebook of every part. ``vectors`` must all be :func:`usable`."""
    longest = vectors.agg(F.max(F.size(column))).first()[0] or 0
    width = -(-longest // parts)
    first = [r[0] for r in vectors.orderBy(id_column, column).select(column).limit(entries).collect()]
    start = quantize(pa.array(first, pa.list_(pa.float64())), parts, width)
    books = [Codebook(part) for part in start]
    for _ in range(rounds if first else 0):
        totals = _entry_sums(vectors, column, books, width)
        sums = np.zeros(parts * len(first) * (width + 1), np.int64)
        sums[list(totals)] = list(totals.values())
        sums = sums.reshape(parts, len(first), width + 1)
        # Integer division rounds down for negative sums too; entries without parts stay.
        books = [Codebook(np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), book.entries))
                 for s, book in zip(sums, books, strict=True)]
    return books


def encode(vectors: DataFrame, column: str, books: list[Codebook]) -> DataFrame:
    """Add ``code`` (one byte for each part) and ``error``, the squared distance between a
    vector and what its code stands for. ``vectors`` must all be :func:`usable`."""
    width = books[0].entries.shape[1]
    schema = T.StructType([f for f in vectors.schema if f.name not in ("code", "error")]
                          + [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def assign(batches):
        for batch in slices(batches):
            parts = quantize(batch.column(column), len(books), width)
            found = [book.nearest(part) for book, part in zip(books, parts, strict=True)]
            codes = np.column_stack([code for code, _ in found]).astype("u1")
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in schema[:-2]], pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(sum(error for _, error in found), pa.int64())], names=schema.names)

    return vectors.mapInArrow(assign, schema)


def digest(books: list[Codebook]) -> str:
    """A fingerprint of codebooks, to tell whether two sets of codes can be compared."""
    return sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()
