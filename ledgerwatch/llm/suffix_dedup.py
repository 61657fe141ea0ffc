"""Removal of byte strings that repeat anywhere in the corpus, by suffix arrays.

A byte goes if a string of ``width`` bytes that covers it also starts at another place, in the
same document or another one. Suffix arrays of everything would have to be merged across
shards; here all occurrences of a repeated string meet in one shard:

1. Every window of a text is assigned to a content-defined anchor (:mod:`~ledgerwatch.llm.anchors`).
   Anchors that occur once cannot hold a repeat. If all occurrences of an anchor have the same
   context, all their windows repeat.
2. Where contexts differ, at the borders of repeated passages, each distinct context is
   cut out once and sent to the shard of its anchor. A shard's suffix array, sorted by
   induction, and its common prefixes tell which windows repeat. Where an anchor has more
   contexts than a shard holds, its windows are parted by longer strings around the anchor,
   again and again until every shard is small.
3. The repeated windows return to their documents, which are rewritten without them.

Strings are judged on the input, not on what is left. Missing texts count as empty; texts
shorter than ``width`` stay whole; repeated rows are repeats of each other; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerwatch.llm.anchors import GRAM, anchor_place, find_anchors
from ledgerwatch.llm.suffix_array import common_prefixes, suffix_array
from ledgerwatch.llm.tables import slices, whole_text
from ledgerwatch.sources.tables import stored

WIDTH = 200
SHARD_BYTES = 2 << 20
SHARD_CONTEXTS = 5000

_DOC = ["doc", "text_hash"]  # tells documents apart; rows equal in both have equal repeats
_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("count", pa.int64())]))


def _texts(docs: DataFrame) -> DataFrame:
    """The texts with their keys, compressed for the joins that bring spans to them."""

    def pack(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches):
            packed = [compress(t) for t in batch.column(3).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(packed, pa.binary())], names=["doc_id", *_DOC, "packed"])

    return _keyed(docs).mapInArrow(pack, "doc_id long, doc long, text_hash long, packed binary")


def _keyed(docs: DataFrame) -> DataFrame:
    text, doc_id = whole_text(), F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(0)).alias("doc"), F.xxhash64(text).alias("text_hash"),
                       text.alias("text"))


def _anchored(docs: DataFrame, width: int) -> DataFrame:
    """One row for each anchor of each document."""

    def find(batches):
        for batch in slices(batches):
            found = [find_anchors(np.frombuffer(t, "u1"), width) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            counts = [len(f[0]) for f in found]
            keys = [pa.array(np.repeat(batch.column(i).to_numpy(), counts)) for i in range(2)]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns[:2]), *[pa.array(c, pa.int32()) for c in columns[2:]]],
                                             names=[*_DOC, "anchor", "context", "first", "count"])

    return _keyed(docs).select(*_DOC, "text").mapInArrow(
        find, "doc long, text_hash long, anchor long, context long, first int, count int")


def repeated_windows(contexts: list[bytes], counts: list[int], width: int) -> list[np.ndarray]:
    """Which of the first ``count`` windows of each context start elsewhere in the contexts too."""
    text = np.frombuffer(b"\xff".join(contexts), "u1")  # a byte that UTF-8 text does not have
    order = suffix_array(text)
    before, common = common_prefixes(text, order)
    long = np.flatnonzero(common >= width)
    repeated = np.zeros(len(text), bool)
    repeated[long] = repeated[before[long]] = True
    starts = np.cumsum([0, *(len(c) + 1 for c in contexts[:-1])])
    return [repeated[s:s + n] for s, n in zip(starts.tolist(), counts, strict=True)]


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype("i1"))).tolist()
    return [{"first": a, "count": b - a} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _signed(data: bytes, seed: int = 0) -> int:
    return xxh3_64_intdigest(data, seed) - (1 << 63)


def split_context(data: bytes, at: int, size: int, width: int) -> list[tuple[int, int, int, int]]:
    """Part the windows of a context, which all hold the ``size`` bytes from ``at``, in two: those
    with more bytes before that string and those with more behind it. Each part's windows
    share a longer string. Gives first window, number of windows, and place and size of that string."""
    count, rest = len(data) - width + 1, width - size
    before = (rest + 1) // 2
    cut = min(count, max(0, at - before + 1))
    parts = [(0, cut, at - before, size + before), (cut, count - cut, at, size + rest + 1 - before)]
    return [p for p in parts if p[1]]


def _settle_crowded(pieces: DataFrame, width: int, shard_contexts: int) -> DataFrame:
    """The repeated windows of contexts that are too many for one shard. Equal windows have the
    anchor at the same place, so they stay together however far their contexts are split."""

    def split(batches):
        for batch in slices(batches, 1 << 20):
            rows = []
            for anchor, context, copies, _, data, at, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for first, count, place, longer in split_context(data, at, size, width):
                    part = data[first:first + count + width - 1]
                    rows.append((anchor, context, first, _signed(data[place:place + longer], longer), _signed(part, place - first),
                                 copies, count, part, place - first, longer))
            types = [pa.int64()] * 6 + [pa.int32(), pa.binary(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    names = ["whole_anchor", "whole_context", "offset", "anchor", "context", "copies", "count", "data", "at", "size"]
    parts = stored(pieces.mapInArrow(split, "whole_anchor long, whole_context long, offset long, anchor long, context long, copies long, "
                                            "count int, data binary, at int, size int"), "context-parts")
    once = stored(parts.groupBy("anchor", "context").agg(
        F.sum("copies").alias("copies"), *[F.first(c).alias(c) for c in ("count", "data", "at", "size")]), "distinct-parts")
    settled = stored(_settle_pieces(once, width, shard_contexts), "settled-parts")
    moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("offset")).alias("first"), r["count"].alias("count")))
    return parts.join(settled, ["anchor", "context"]).groupBy("whole_anchor", "whole_context").agg(
        F.flatten(F.collect_list(moved)).alias("runs")).toDF("anchor", "context", "runs")


def _settle_pieces(pieces: DataFrame, width: int, shard_contexts: int) -> DataFrame:
    """The repeated windows of distinct contexts: one suffix array for each shard of whole anchors."""

    def sort(batches):
        held, size = [], 0
        for batch in slices(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True):
                if size > SHARD_BYTES and row[0] != held[-1][0]:
                    yield settled(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield settled(held)

    def settled(rows):
        flags = repeated_windows([r[4] for r in rows], [r[3] for r in rows], width)
        runs = [[{"first": 0, "count": r[3]}] if r[2] > 1 else _runs(f) for r, f in zip(rows, flags, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array(runs, _RUNS)],
                                          names=["anchor", "context", "runs"])

    def sorted_shards(few):
        return few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            sort, "anchor long, context long, runs array<struct<first: long, count: long>>")

    crowded = stored(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("size"))
                     .filter((F.col("n") > shard_contexts) & (F.col("size") < width)).select("anchor"), "crowded-anchors")
    if crowded.isEmpty():
        return sorted_shards(pieces)
    return sorted_shards(pieces.join(crowded, "anchor", "left_anti")).unionByName(
        _settle_crowded(pieces.join(crowded, "anchor", "left_semi"), width, shard_contexts))


def _settle(contested: DataFrame, texts: DataFrame, width: int, shard_contexts: int) -> DataFrame:
    """The repeated windows of every distinct context of anchors whose contexts differ."""

    def cut(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, 1 << 20):
            rows = []
            for packed, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = expand(packed)
                for p in places:
                    data = text[p["first"]:p["first"] + p["count"] + width - 1]
                    rows.append((p["anchor"], p["context"], p["copies"], p["count"], data, anchor_place(data, width), GRAM))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=["anchor", "context", "copies", "count", "data", "at", "size"])

    one = stored(contested.groupBy("anchor", "context")
                 .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*_DOC, "first", "count")).alias("at")), "contexts")
    places = one.groupBy(F.col("at.doc").alias("doc"), F.col("at.text_hash").alias("text_hash")).agg(
        F.collect_list(F.struct("anchor", "context", "copies", "at.first", "at.count")).alias("places"))
    # Equal rows have equal texts: one of them is enough.
    found = texts.select(*_DOC, "packed").join(places, _DOC).dropDuplicates(_DOC).select("packed", "places")
    pieces = found.mapInArrow(cut, "anchor long, context long, copies long, count int, data binary, at int, size int")
    return _settle_pieces(stored(pieces, "context-bytes"), width, shard_contexts)


def remove_repeats(docs: DataFrame, width: int = WIDTH, shard_contexts: int = SHARD_CONTEXTS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes, of every document."""
    texts = _texts(docs)
    rows = stored(_anchored(docs, width), "anchors")
    shared = stored(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
                    .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("contested")), "shared-anchors")
    hits = stored(rows.join(shared, "anchor"), "shared-contexts")
    contested = hits.filter("contested")
    settled = stored(_settle(contested, texts, width, shard_contexts), "settled-contexts")
    part = contested.join(settled, ["anchor", "context"]).select(*_DOC, "first", F.explode("runs").alias("run"))
    runs = (hits.filter("NOT contested").select(*_DOC, F.col("first").cast("long").alias("first"), F.col("count").cast("long").alias("count"))
            .unionByName(part.select(*_DOC, (F.col("first") + F.col("run.first")).alias("first"), F.col("run.count").alias("count"))))
    runs = runs.groupBy(*_DOC).agg(F.collect_list(F.struct("first", "count")).alias("runs"))

    def rewrite(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, 1 << 20):
            out = []
            for packed, found in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                data = np.frombuffer(expand(packed), "u1")
                if not found.is_valid:
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                first, count = (found.values.field(i).to_numpy() for i in range(2))
                steps = np.zeros(len(data) + 1, "i4")
                np.add.at(steps, first, 1)
                np.add.at(steps, first + count + width - 1, -1)
                gone = np.cumsum(steps[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(runs, _DOC, "left").select("doc_id", "packed", "runs")
            .mapInArrow(rewrite, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
