"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the text's word
shingles. Fingerprints within ``radius`` differing bits are linked, and linked documents form
components. Two such fingerprints agree on at least one of ``radius + 1`` blocks of bits, so
each distinct fingerprint is sorted under each of its blocks, and only tiles that share a
block value are compared, by exclusive-or and bit counts over whole tiles. Tiles whose bit
counts all differ by more than the radius are skipped. Only distinct fingerprints are
compared, and a tile pair yields a spanning set of links rather than all pairs.

Texts are lower-cased (A-Z only) and cut at ASCII white space. A text with fewer words than a
shingle is one shingle; a text without words has fingerprint zero, which links like any other.
Missing texts count as empty; repeated rows get equal results; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from ledgerwatch.llm.tables import slices, whole_text
from ledgerwatch.operators.components import connected_components
from ledgerwatch.sources.tables import stored

SEED = 42
TILE = 1024
PIECE_BYTES = 1 << 20  # of a text that is cut into shingles at a time

_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def shingles(text: str, words: int) -> Iterator[list[bytes]]:
    """The word shingles of a text, repeats included, in lists of bounded size."""
    data, held, at = text.encode().lower(), [], 0
    whole = True
    while at < len(data):
        end = _SPACE.search(data, at + PIECE_BYTES)
        end = end.start() if end else len(data)
        found, at = held + data[at:end].split(), end
        held = found[max(0, len(found) - words + 1):]
        if len(found) >= words:
            whole = False
            joined = b" ".join(found)
            ends = np.cumsum([len(w) + 1 for w in found]) - 1
            starts = np.concatenate([[0], ends[:-words] + 1])
            yield [joined[a:b] for a, b in zip(starts.tolist(), ends[words - 1:].tolist(), strict=True)]
    if whole and held:
        yield [b" ".join(held)]


def fingerprints(texts: list[str], words: int) -> np.ndarray:
    """The fingerprint of each text, as unsigned 64-bit integers."""
    ones, counts = np.zeros((len(texts), 64), "i8"), np.zeros(len(texts), "i8")
    owners, sizes, hashes = [], [], []

    def count():
        if hashes:
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), "u1").reshape(-1, 8), axis=1)
            np.add.at(ones, owners, np.add.reduceat(bits, np.cumsum([0, *sizes[:-1]]), axis=0, dtype="i8"))
            np.add.at(counts, owners, sizes)
        for held in (owners, sizes, hashes):
            held.clear()

    for owner, text in enumerate(texts):
        for part in shingles(text, words):
            owners.append(owner)
            sizes.append(len(part))
            hashes += [xxh64_digest(s, SEED) for s in part]
            if len(hashes) > PIECE_BYTES // 4:
                count()
    count()
    return np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").ravel().astype("u8")


def fingerprint_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (a signed 64-bit integer) of every whole
    document."""

    def compute(batches):
        for batch in slices(batches, 1 << 20):
            found = fingerprints(batch.column(2).to_pylist(), words)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view("i8"))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(whole_text()).alias("text_hash"),
                        whole_text().alias("text"))
            .mapInArrow(compute, "doc_id long, text_hash long, fingerprint long"))


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in two tiles of unsigned fingerprints that differ in at most ``radius`` bits."""
    a, b = np.bitwise_count(left), np.bitwise_count(right)
    if int(a.min()) - int(b.max()) > radius or int(b.min()) - int(a.max()) > radius:
        return np.empty(0, "i8"), np.empty(0, "i8")
    return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect what the close pairs of two tiles connect: each fingerprint with the
    least one that it reaches through those pairs."""
    i, j = close_pairs(left, right, radius)
    nodes, ends = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    i, j = ends[:len(i)], ends[len(i):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        if (new == label).all():
            break
        label = new[new]
    far = label != np.arange(len(nodes))
    return np.stack([nodes[label[far]], nodes[far]], axis=1)


def block_masks(radius: int) -> list[int]:
    """Masks that part 64 bits into ``radius + 1`` blocks."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within the radius."""
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius)]

    def compare(batches):
        open_tiles: list[tuple] = []  # earlier tiles that end with the block that the next one begins with
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                block, value = part.column(0).to_numpy(), part.column(1).to_numpy()
                prints = part.column(2).to_numpy().view("u8")
                first, last = (block[0], value[0]), (block[-1], value[-1])
                # Bit counts ascend within a block, so tiles that fall behind are out of reach for good.
                least = int(prints[0]).bit_count() - radius
                open_tiles = [t for t in open_tiles if t[0] == first and int(t[1][-1]).bit_count() >= least]
                found = [spanning_links(t[1], prints, radius) for t in open_tiles]
                found = np.concatenate([*found, spanning_links(prints, prints, radius)]).view("i8")
                if first != last:
                    open_tiles = []
                open_tiles.append((last, prints[(block == last[0]) & (value == last[1])]))
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["src", "dst"])

    blocks = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
                                 for i, m in enumerate(signed)]))
    return (distinct.select("fingerprint", blocks.alias("b")).select("b.block", "b.value", "fingerprint")
            .repartition("block", "value")
            .sortWithinPartitions("block", "value", F.bit_count("fingerprint"), "fingerprint")
            .mapInArrow(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id`` (the smallest ``doc_id`` that links reach, its own included), ``text_hash``, and
    ``leads``, which is true for one text of each component."""
    prints = stored(fingerprint_documents(docs, words), "simhash-rows")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash"))
    distinct = stored(prints.groupBy("fingerprint").agg(least.alias("least")), "simhash-distinct")
    parts = connected_components(link_fingerprints(distinct, radius))
    named = stored(distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "simhash-parts")
    leaders = stored(named.groupBy("component").agg(F.min("least").alias("leader")), "simhash-leaders")
    found = stored(named.join(leaders, "component").select("fingerprint", "leader"), "simhash-components")
    leads = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (F.col("text_hash") == F.col("leader.text_hash"))
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"), "text_hash", leads.alias("leads"))
