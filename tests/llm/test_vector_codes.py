"""Vector codes against plain integer arithmetic over all entries."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from ledgerwatch.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = [[math.floor(1024 * x) for x in r[1]] for r in rows]
    width = len(whole[0]) // parts
    pieces = [[v[p * width:(p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(piece) for piece in column[:entries]] for column in pieces]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(piece, entry)), i) for i, entry in enumerate(book)) for piece in column]
                for column, book in zip(pieces, books)]

    for _ in range(rounds):
        for column, book, found in zip(pieces, books, assign()):
            for i in range(len(book)):
                mine = [piece for piece, (_, code) in zip(column, found) if code == i]
                if mine:
                    book[i] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = [sum(column[i][0] for column in found) for i in range(len(rows))]
    labels = defaultdict(int)
    for row, error in zip(rows, errors):
        labels[row[2]] += error
    return sorted((row[0], "".join(f"{column[i][1]:02x}" for column in found), errors[i], labels[row[2]], digest)
                  for i, row in enumerate(rows))


def test_codes_equal_plain_arithmetic(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in np.float32(rng.normal(0, 0.1, 8))], [None, 1, 2][i % 3], "q") for i in rng.permutation(400)]
    # Odd vectors: missing, with missing or endless components, equal to each other, and all zero.
    rows += [(1000, None, 1, "q"), (1001, [None] * 8, 1, "q"), (1002, [float("nan")] * 8, 1, "q"), (1003, [float("inf")] * 8, None, "q"),
             *[(1010 + i, rows[0][1], 1, "q") for i in range(50)], *[(1100 + i, [0.0] * 8, None, "q") for i in range(5)]]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert sorted(tuple(r) for r in jobs.embedding_codes(spark, str(tmp_path)).collect()) == plain_codes(rows)


def test_nearest_entry_is_exact_with_ties():
    rng = np.random.default_rng(4)
    for spread in (2, 50, 10**6):
        book = vector_codes.Codebook(rng.integers(-spread, spread, (60, 3)))
        vectors = rng.integers(-spread, spread, (500, 3))
        apart = ((vectors[:, None] - book.entries[None]) ** 2).sum(2)
        codes, distances = book.nearest(vectors)
        assert codes.tolist() == apart.argmin(1).tolist() and distances.tolist() == apart.min(1).tolist()


def test_few_short_and_huge_vectors(spark, tmp_path):
    rows = [(1, [0.5] * 6, 1, "q"), (2, [0.5], 1, "q"), (3, [], None, "q"), (4, [3e38] * 6, None, "q")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "few" / "embeddings.parquet"))
    got = {r.vec_id: r for r in jobs.embedding_codes(spark, str(tmp_path / "few")).collect()}
    assert {i: r.error for i, r in got.items()} == dict.fromkeys((1, 2, 3, 4), 0)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert jobs.embedding_codes(spark, str(tmp_path / "none")).collect() == []
