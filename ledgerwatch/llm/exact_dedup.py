"""Exact duplicates among documents, found through an extendible-hash index.

Two texts are equal when they are identical without white space. The index lives in the
shared folder. Its directory has one slot for each value of the low bits of a text's hash;
while a bucket is overfull the directory doubles and the bucket splits by one more bit. Each
task first folds its own repeats of a text into one entry, so a text that fills a third of
the table reaches its bucket as a few entries. The task that owns a bucket then reads the
entries in hash order, chains those whose hashes collide and compares their bytes.

Of equal texts, the row whose original text has the most characters stays, then the smallest
``doc_id``. Missing texts count as empty, and all empty texts are equal. A missing id comes
after all others. Rows that repeat both id and text share one fate. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import slices, whole_text
from ledgerwatch.sources.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
ENTRY = "key long, text string, text_sha256 string, copies long, n_chars long, doc_id long"
GROUP = "text_sha256 string, keep_id long, keep_chars long, group_size long"

#: Text in a bucket above which it is split, and the most slots that the directory may have.
BUCKET_BYTES = 8 << 20
MOST_SLOTS = 1 << 16

#: Text that a task holds back to fold its repeats.
FOLDED_BYTES = 32 << 20


def grow_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each directory slot.

    ``sizes`` holds the bytes that fall to each slot of the largest directory allowed, a power
    of two; a bucket still overfull at that size stays so and is read in pieces.
    """
    buckets, count = np.zeros(1, "i8"), 1
    while len(buckets) < len(sizes):
        slots = sizes.reshape(-1, len(buckets)).sum(axis=0)
        overfull = np.flatnonzero(np.bincount(buckets, weights=slots, minlength=count)[buckets] > capacity)
        if not len(overfull):
            break
        twin = buckets.copy()
        twin[overfull] = np.arange(count, count + len(overfull))
        buckets, count = np.concatenate([buckets, twin]), count + len(overfull)
    return buckets


def _better(a: tuple, b: tuple) -> tuple:
    """The row that stays of two (characters, id) pairs."""
    return max(a, b, key=lambda x: (x[0], x[1] is not None, -(x[1] or 0)))


def _fold(batches):
    """One entry for each distinct text that a task holds at a time."""
    held: dict[str, list] = {}
    size = 0

    def entries():
        rows = [(key, text, sha, copies, *best) for text, (key, sha, copies, best) in held.items()]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield from slices([pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                      names=["key", "text", "text_sha256", "copies", "n_chars", "doc_id"])])

    for batch in slices(batches):
        for key, text, sha, copies, n_chars, doc_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (entry := held.get(text)) is None:
                held[text] = [key, sha, copies, (n_chars, doc_id)]
                size += len(text)
            else:
                entry[2] += copies
                entry[3] = _better(entry[3], (n_chars, doc_id))
        if size > FOLDED_BYTES:
            yield from entries()
            held.clear()
            size = 0
    yield from entries()


def _chain(batches):
    """Merge the entries of a bucket, which come in hash order: those of one hash form a
    chain with one link for each different text."""
    key, chain = None, {}

    def groups(done):
        return pa.RecordBatch.from_pylist(
            [{"text_sha256": sha, "keep_id": best[1], "keep_chars": best[0], "group_size": copies} for sha, copies, best in done],
            schema=pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("keep_chars", pa.int64()),
                              ("group_size", pa.int64())]))

    for batch in slices(batches):
        done = []
        for k, text, sha, copies, n_chars, doc_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if k != key:
                done += chain.values()
                key, chain = k, {}
            if (link := chain.get(text)) is None:
                chain[text] = [sha, copies, (n_chars, doc_id)]
            else:
                link[1] += copies
                link[2] = _better(link[2], (n_chars, doc_id))
        yield groups(done)
    yield groups(chain.values())


def exact_groups(docs: DataFrame, key: Column | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id`` (the row that stays), ``group_size``,
    ``kept``, ``text_sha256`` of the text without white space, and ``n_chars`` of the whole text.

    ``key`` is the hash of the column ``text`` that places a text in the index.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("original")).select(
        "doc_id", F.char_length("original").cast("long").alias("n_chars"),
        F.translate("original", WHITE_SPACE, "").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text") if key is None else key)
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    rows = stored(texts.select("doc_id", "n_chars", "text_sha256", "key", F.octet_length("text").alias("size")),
                  "exact-rows")

    slot = F.col("key").bitwiseAND(MOST_SLOTS - 1)
    sizes = np.zeros(MOST_SLOTS)
    for row in (rows.groupBy("key").agg(F.max("size").alias("size"))
                .groupBy(slot.alias("slot")).agg(F.sum("size").alias("size")).collect()):  # MOST_SLOTS rows at most
        sizes[row["slot"]] = row["size"]
    buckets = grow_directory(sizes, bucket_bytes)
    directory = spark.createDataFrame(list(enumerate(buckets.tolist())), "slot long, bucket long")

    entries = texts.select("key", "text", "text_sha256", F.lit(1).cast("long").alias("copies"), "n_chars", "doc_id")
    placed = (entries.mapInArrow(_fold, ENTRY)
              .withColumn("slot", F.col("key").bitwiseAND(len(buckets) - 1))
              .join(F.broadcast(directory), "slot"))
    owned = placed.repartition("bucket").sortWithinPartitions("key").select(*entries.columns)
    groups = stored(owned.mapInArrow(_chain, GROUP), "exact-index")
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))).alias("kept"),
        "text_sha256", "n_chars")
