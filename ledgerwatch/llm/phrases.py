"""Phrases whose words occur together more often than their parts would explain.

Occurrences are counted in HAT-tries. Every word of a text starts a path of up to three word ids;
a shallow trie over the ids leads to hash containers of paths, and a container that grows too
large bursts into a node with smaller ones. When a task's trie is full, its subtrees leave as
sorted runs, cut into partitions by the prefix that they lie under, and each partition merges
its runs. The count of a shorter phrase is that of all paths below it.

Results: letters A-Z are lowered; a phrase does not cross a mark or line break; languages are
counted apart, a missing one as ``und``; a missing or empty text has no words; repeated rows count
each time; an empty table gives no phrases; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import slices, whole_text
from ledgerwatch.sources.tables import stored

#: Paths in a hash container before it bursts, and in a task's tries before their subtrees leave.
BURST, FULL = 16_384, 600_000

#: Bytes of text whose phrases one merge takes.
MERGE_BYTES = 4 << 20

#: A two-word prefix is spread over this many neighbouring partitions by the word after it, so
#: that not even a pair of words found in every text keeps one task busy.
SPREAD = 64

RUNS = "lang string, part long, phrases binary, counts binary"
COUNTS = "lang string, phrase string, occurrences long"

_WORD, _DIGIT = 21, 7  # bits of a word id in a path of three, and of a step down the trie
_PAIR = 2 * _WORD
_MOST_WORDS = 1 << _WORD
_CHUNK = 1 << 20  # bytes of text split into words at a time

# Marks and line breaks end a piece; they become a byte that no UTF-8 text holds.
_END = b"\xff"
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)


class HatTrie:
    """Counts paths of word ids, packed into integers with the first word highest."""

    def __init__(self):
        self.root: Counter | dict = Counter()
        self.size = 0

    def add(self, paths: np.ndarray) -> None:
        """Count paths, which must be in ascending order."""
        if len(paths):
            self.root = self._add(self.root, paths, 3 * _WORD - _DIGIT)

    def _add(self, node: Counter | dict, paths: np.ndarray, shift: int) -> Counter | dict:
        if isinstance(node, Counter):
            before = len(node)
            node.update(paths.tolist())
            self.size += len(node) - before
            return self._burst(node, shift) if len(node) > BURST else node
        steps = (paths >> shift) & ((1 << _DIGIT) - 1)
        starts = np.flatnonzero(np.diff(steps, prepend=-1))
        for step, start, end in zip(steps[starts].tolist(), starts, [*starts[1:], len(paths)], strict=True):
            node[step] = self._add(node.get(step, Counter()), paths[start:end], shift - _DIGIT)
        return node

    def _burst(self, container: Counter, shift: int) -> dict:
        node = defaultdict(Counter)
        mask = (1 << _DIGIT) - 1
        for path, count in container.items():
            node[path >> shift & mask][path] = count
        return dict(node)

    def containers(self, node: Counter | dict | None = None) -> Iterator[Counter]:
        """The containers of all subtrees, in the order of their paths."""
        node = self.root if node is None else node
        if isinstance(node, Counter):
            yield node
        else:
            for step in sorted(node):
                yield from self.containers(node[step])


class _WordIds(dict):
    """Numbers words in the order in which they come; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PhraseCounter:
    """Counts the phrases of one language in one task."""

    def __init__(self, partitions: int):
        self.partitions = partitions
        self._clear()

    def _clear(self) -> None:
        self.ids, self.trie = _WordIds({_END: 0}), HatTrie()

    def add(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes, bytes]]:
        """Count the phrases of some texts; yields the runs that have to leave for it."""
        data = _END.join([text.encode().lower() for text in texts]).translate(_ENDS).replace(_END, b" \xff ")
        open_words, at = [], 0
        while at < len(data):
            end = data.find(b" ", at + _CHUNK)
            end = len(data) if end < 0 else end
            words = open_words + data[at:end].split() + ([_END, _END] if end == len(data) else [])
            if self.trie.size > FULL or len(self.ids) + len(words) > _MOST_WORDS:
                yield from self.runs()
            ids = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
            first, second, third = ids[:-2], ids[1:-1], ids[2:]
            paths = (first << _PAIR | second << _WORD | np.where(second > 0, third, 0))[first > 0]
            paths.sort()
            self.trie.add(paths)
            open_words, at = words[-2:], end

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Empty the trie: for each partition, its phrases in order and their counts."""
        words = [b"", *list(self.ids)[1:]]
        ordered = sorted(range(len(words)), key=words.__getitem__)
        rank = np.empty(len(words), np.int64)
        rank[ordered] = np.arange(len(words))
        containers = list(self.trie.containers())
        paths = np.concatenate([np.fromiter(c, np.int64, len(c)) for c in containers])
        counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in containers])
        self._clear()
        if not len(paths):
            return
        mask = _MOST_WORDS - 1
        paths = rank[paths >> _PAIR] << _PAIR | rank[paths >> _WORD & mask] << _WORD | rank[paths & mask]
        order = np.argsort(paths)
        paths, counts = paths[order], counts[order]
        whole = paths & mask > 0
        keys, totals = [np.zeros(1, np.int64), paths[whole]], [counts.sum(keepdims=True), counts[whole]]
        for bits in (_WORD, _PAIR):  # the subtrees below pairs and below single words
            prefixes = paths >> bits << bits
            starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
            whole = prefixes[starts] >> bits & mask > 0
            keys.append(prefixes[starts][whole])
            totals.append(np.add.reduceat(counts, starts)[whole])
        yield from self._cut([words[i] for i in ordered], np.concatenate(keys), np.concatenate(totals))

    def _cut(self, words: list[bytes], keys: np.ndarray, totals: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        mask = _MOST_WORDS - 1
        first, second, third = keys >> _PAIR, keys >> _WORD & mask, keys & mask
        hashed = np.fromiter(map(crc32, words), np.uint64, len(words))
        prefix = (hashed[first] * np.uint64(0x9E3779B97F4A7C15) ^ hashed[second] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(20)
        part = ((prefix + hashed[third] % np.uint64(SPREAD)) % np.uint64(self.partitions)).astype(np.int64)
        order = np.lexsort((keys, part))
        part, totals = part[order], totals[order]
        plain = pa.array(words, pa.binary())
        after = pa.array([b"", *[b" " + w for w in words[1:]]], pa.binary())
        lines = pc.binary_join_element_wise(plain.take(pa.array(first[order])), after.take(pa.array(second[order])),
                                            after.take(pa.array(third[order])), b"\n", b"")
        _, offsets, data = lines.buffers()
        offsets, compress = np.frombuffer(offsets, np.int32), zstandard.ZstdCompressor(level=1).compress
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(part)], strict=True):
            yield int(part[start]), compress(data[offsets[start]:offsets[end]]), compress(totals[start:end].tobytes())


def merge_runs(runs: Iterable[tuple[bytes, bytes]], least: int) -> tuple[list[bytes], np.ndarray]:
    """The phrases of some runs that occur ``least`` times or more, in order, and their counts."""
    unpack = zstandard.ZstdDecompressor().decompress
    phrases, counts = [], []
    for lines, totals in runs:
        phrases += unpack(lines).split(b"\n")[:-1]
        counts.append(np.frombuffer(unpack(totals), np.int64))
    order = sorted(range(len(phrases)), key=phrases.__getitem__)  # merges what is in order already
    phrases = [phrases[i] for i in order]
    starts = [0, *[i for i in range(1, len(phrases)) if phrases[i] != phrases[i - 1]]]
    totals = np.add.reduceat(np.concatenate(counts)[order], starts)
    kept = np.flatnonzero(totals >= least)
    return [phrases[starts[i]] for i in kept.tolist()], totals[kept]


def count_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """All phrases of one to three words that occur ``least`` times or more in a language, with
    columns as in :data:`COUNTS`. The empty phrase stands for all words of the language."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 + size // MERGE_BYTES

    def count(batches):
        counters = defaultdict(lambda: PhraseCounter(partitions))

        def batch_of(lang, runs):
            parts, phrases, counts = zip(*runs, strict=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(parts), pa.string()), pa.array(parts, pa.int64()),
                                               pa.array(phrases, pa.binary()), pa.array(counts, pa.binary())],
                                              names=["lang", "part", "phrases", "counts"])

        for batch in slices(batches):
            by_lang = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_lang[lang].append(text)
            for lang, found in by_lang.items():
                if runs := list(counters[lang].add(found)):
                    yield batch_of(lang, runs)
            while len(counters) > 1 and sum(c.trie.size for c in counters.values()) > FULL:
                lang = max(counters, key=lambda name: counters[name].trie.size)
                yield batch_of(lang, list(counters.pop(lang).runs()))
        for lang, counter in counters.items():
            if runs := list(counter.runs()):
                yield batch_of(lang, runs)

    def merge(batches):
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns], strict=True))
        for (lang, _), runs in groupby(rows, key=lambda row: row[:2]):
            phrases, totals = merge_runs((run[2:] for run in runs), least)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()),
                                              pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(totals)],
                                             names=["lang", "phrase", "occurrences"])

    runs = texts.mapInArrow(count, RUNS).repartition(1 + partitions // 8, "lang", "part")
    return runs.sortWithinPartitions("lang", "part").mapInArrow(merge, COUNTS)


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two and three words that stick together most, ``top`` for each language.

    A phrase of ``a`` occurrences is cut where its parts explain it best: the score is the least of
    ``a * a / (l * r)`` in millionths over all cuts, ``l`` and ``r`` being the occurrences of the two
    parts. Phrases of which ``inside_percent`` or more lie inside one longer phrase are left out.
    """
    counts = stored(count_phrases(docs, least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("occurrences").alias("a"), words.alias("words")).filter(F.size("words") > 1)
    longer = phrases.filter(F.size("words") > 2).select(
        "lang", "a", F.explode(F.array(*[F.array_join(F.slice("words", i, 2), " ") for i in (1, 2)])).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = phrases.join(around, ["lang", "phrase"], "left").filter(
        F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * inside_percent))
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = counts.select("lang", F.col("phrase").alias(side), F.col("occurrences").alias(name))
        cuts = cuts.join(parts, ["lang", side])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumns({"above": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "below": l * r})
    scored = cuts.select("lang", "phrase", "a", "l", "r", "k", F.expr("above div below").alias("score"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.*")
    n = counts.filter(F.col("phrase") == "").select("lang", F.col("occurrences").alias("n"))
    best = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # First the best of each slice, so that no task orders all phrases of a language.
    few = (lowest.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(256)))
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*best))).filter(F.col("rank") <= top))
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.filter(F.col("rank") <= top).join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
