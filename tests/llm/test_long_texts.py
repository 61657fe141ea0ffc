"""Texts of tens of megabytes: equal results in pieces, within a worker's memory."""

from __future__ import annotations

import resource
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pytest
import xxhash

from ledgerwatch.llm import language_id, simhash

SIZE = 50_000_000


def long_text(size: int = SIZE) -> str:
    words = " ".join(f"w{i % 977}x{i % 89} " for i in range(100_000))
    return (words * (size // len(words) + 1))[:size]


def fingerprint() -> np.ndarray:
    return simhash.fingerprints([long_text()], 3)


def language() -> np.ndarray:
    return language_id.text_vectors([long_text()])


def _grown(work) -> int:
    """Megabytes by which a job raises the peak of its process."""
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert work().any()
    return (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024


@pytest.mark.parametrize("work", [fingerprint, language])
def test_memory_stays_bounded(work):
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as pool:
        assert pool.submit(_grown, work).result() < 500


@pytest.mark.parametrize("words", [1, 2, 3, 7])
def test_shingles_do_not_depend_on_pieces(monkeypatch, words):
    texts = ["", " ", "one", "one two", "A b\tc  d\x0be f g\n", long_text(300), "x" * 90 + " y z " + "w" * 40]
    for piece in (1, 5, 64, 1 << 20):
        monkeypatch.setattr(simhash, "PIECE_BYTES", piece)
        for text, found in zip(texts, simhash.fingerprints(texts, words).tolist(), strict=True):
            parts = text.lower().split()
            grams = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
            hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
            assert found == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_language_vectors_do_not_depend_on_pieces(monkeypatch):
    texts = [None, "", "1 2", "a", "Ünder the old Σίσυφος, 東京 and so on", long_text(500)]
    whole = language_id.text_vectors(texts)
    monkeypatch.setattr(language_id, "_PIECE_CHARS", 7)
    assert np.allclose(whole, language_id.text_vectors(texts), atol=1e-6)
    assert whole.any(axis=1).tolist() == [False, False, False, True, True, True]
