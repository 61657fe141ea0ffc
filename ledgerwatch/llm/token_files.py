"""Token ids of documents in compressed files that can be read document by document.

Documents are encoded with a byte-level vocabulary of the ``tokenizers`` library, closed with
an end id, and written in ascending ``doc_id`` order, one file for each range of ids. A file
is a sequence of independent zstandard frames, one for each document, followed by two
skippable frames: the document ids, and a seek table in the public seekable format
(compressed size, size and checksum of every frame). A reader loads the tables at the end
of the file and then decompresses only the documents it wants; any zstandard tool can also
unpack the whole file.

Results: a missing or empty text becomes the end id alone; repeated and missing document
ids keep one frame for each row, missing ids first; an empty table gives no files; other
columns are ignored. A task that is run again writes a new file, and only files of
completed tasks are listed in the manifest.
"""

from __future__ import annotations

import re
import string
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm.tables import slices, whole_text
from ledgerwatch.sources.tables import shared_path, stored

MANIFEST = "file string, first_doc long, documents long, tokens long"
SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

#: Words that one Python worker remembers before it lets go of those that it has not met lately.
REMEMBERED = 600_000

NO_ID = -(2**63)  # stands for a missing document id in a file
_DOC_IDS, _SEEK_TABLE = 0x184D2A50, 0x184D2A5E  # magic numbers of the two skippable frames
_SEEKABLE, _HAS_CHECKSUMS = 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

# Between two words with exactly one space, no token of a byte-level vocabulary crosses.
_BORDER = re.compile(r"(?<=\S)(?= \S)")
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]

# Marks that end words; an apostrophe may begin a token with letters.
_MARKS = string.punctuation.replace("'", "")


class WordCache:
    """Encodes texts with a ``tokenizers`` file, each distinct word only once.

    Byte-level vocabularies attach a single space to the word after it, so the ids of a text
    are those of its words, each with its space or line break, one after the other.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        (self.line_break,) = self._ids("\n")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width)

    def _encode_lines(self, words: list[str]) -> list[bytes]:
        """The ids of texts without line breaks, encoded as the lines of a few longer texts."""
        lines = ["".join([w + "\n" for w in words[i:i + 200]]) for i in range(0, len(words), 200)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for encoding in found for i in encoding.ids], self.width)
        data, size, out, at = ids.tobytes(), ids.itemsize, [], 0
        for end in (np.flatnonzero(ids == self.line_break) * size).tolist():
            out.append(data[at:end])
            at = end + size
        return out

    def _learn(self, words: set[str]) -> None:
        """Remember new words. Marks that end a word are tokens of their own after a letter or
        digit, so the word is encoded without them."""
        known, spaced, broken, ended = self.known, [], [], []
        for word in words:
            stem = word.rstrip(_MARKS)
            if stem != word and stem and stem[-1].isalnum() and not any(s in word for s in self.specials):
                ended.append((word, stem))
                if stem in known:
                    continue
                known[stem] = b""
            else:
                stem = word
            if stem.split() == [stem]:
                spaced.append(stem)
            elif stem[:1] == "\n" and stem.split() == [stem[1:]]:
                broken.append(stem)
            else:  # white space elsewhere, such as a line break at the end
                known[stem] = self._ids(f" {stem}").tobytes()
        known.update(zip(spaced, self._encode_lines([" " + w for w in spaced]), strict=True))
        start = self.line_break.tobytes()
        known.update((w, start + i) for w, i in zip(broken, self._encode_lines([w[1:] for w in broken]), strict=True))
        marks = list({word[len(stem):] for word, stem in ended}.difference(self.marks))
        self.marks.update(zip(marks, self._encode_lines(marks), strict=True))
        for word, stem in ended:
            known[word] = known[stem] + self.marks[word[len(stem):]]

    def _words(self, text: str) -> tuple[np.ndarray | None, list[str]]:
        """The words of a text as keys of ``known``, and the ids of what comes before them."""
        spaced = f"\n{text}\n"
        if not ("  " in spaced or " \n" in spaced or "\n " in spaced or "\n\n" in spaced or any(c in text for c in _OTHER_SPACES)):
            # One space or line break parts any two words; the one added in front is dropped later.
            return None, spaced[:-1].replace("\n", " \n").split(" ")[1:]
        head, *rest = _BORDER.split(text)
        return self._ids(head), [w[1:] for w in rest]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, out = self.known, []
        cut = [self._words(text) for text in texts]
        found = [list(map(known.get, words)) for _, words in cut]
        gaps = [[i for i, ids in enumerate(parts) if ids is None] for parts in found]
        new = {words[i] for (_, words), places in zip(cut, gaps, strict=True) for i in places}
        met = new & self.older.keys()
        known.update((word, self.older[word]) for word in met)
        self._learn(new - met)
        for (head, words), parts, places in zip(cut, found, gaps, strict=True):
            for i in places:
                parts[i] = known[words[i]]
            ids = np.frombuffer(b"".join(parts), self.width)
            out.append(ids[1:] if head is None else np.concatenate([head, ids]))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> WordCache:
    """The encoder of a file, loaded once for each Python worker."""
    return WordCache(path)


def _skippable(magic: int, data: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data


class TokenFileWriter:
    """Appends the ids of documents to an output stream as independent frames."""

    def __init__(self, out, width: str):
        self.out, self.width, self.entries, self.doc_ids = out, width, [], []
        self.compress = zstandard.ZstdCompressor(level=1).compress

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype(self.width, copy=False).tobytes()
        frame = self.compress(data)
        self.out.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        width = np.dtype(self.width).itemsize
        self.out.write(_skippable(_DOC_IDS, bytes([width]) + np.array(self.doc_ids, "<i8").tobytes()))
        footer = len(self.entries).to_bytes(4, "little") + bytes([_HAS_CHECKSUMS]) + _SEEKABLE.to_bytes(4, "little")
        self.out.write(_skippable(_SEEK_TABLE, np.array(self.entries, _ENTRY).tobytes() + footer))


class TokenFile:
    """Random access to a token file: ``doc_ids``, ``lengths`` and the ids of any document."""

    def __init__(self, source):
        self.source, size = source, source.size()
        count = int.from_bytes(self._read(size - 9, 4), "little")
        if int.from_bytes(self._read(size - 4, 4), "little") != _SEEKABLE:
            raise ValueError("not a seekable token file")
        table = size - 9 - count * _ENTRY.itemsize
        self.entries = np.frombuffer(self._read(table, count * _ENTRY.itemsize), _ENTRY)
        ids = self._read(table - 8 - count * 8 - 1, count * 8 + 1)
        self.width = f"<u{ids[0]}"
        self.doc_ids = np.frombuffer(ids, "<i8", offset=1)
        self.lengths = self.entries["size"].astype("i8") // ids[0]
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype="i8")])
        self.decompress = zstandard.ZstdDecompressor().decompress

    def _read(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at a position; the frame's checksum must match."""
        packed, size, checksum = (int(x) for x in self.entries[position])
        data = self.decompress(self._read(int(self.offsets[position]), packed), max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"damaged frame {position}")
        return np.frombuffer(data, self.width)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode and write all documents; return the manifest, one row for each file.

    ``folder`` must be a location that all executors share (a new folder under the cluster's
    shared one by default), ``tokenizer_file`` a path that they can all read.
    """
    spark = docs.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(folder or shared_path(spark, "token-files"))
    root = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()

    def write(batches):
        store, path = fs.FileSystem.from_uri(root)
        name, out, writer, tokens = f"{uuid.uuid4().hex}.zst", None, None, 0
        for batch in slices(batches):
            encode = encoder(tokenizer_file)
            if writer is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                writer = TokenFileWriter(out, encode.width)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode.encode(batch.column(1).to_pylist()), strict=True):
                writer.add(doc_id, np.append(ids, ids.dtype.type(end_id)))
                tokens += len(ids) + 1
        if writer is not None:
            writer.close()
            out.close()
            first = None if writer.doc_ids[0] == NO_ID else writer.doc_ids[0]
            yield pa.RecordBatch.from_pylist(
                [{"file": f"{root}/{name}", "first_doc": first, "documents": len(writer.doc_ids), "tokens": tokens}],
                schema=pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("documents", pa.int64()),
                                  ("tokens", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files in a manifest, all or only those in ``doc_ids``.

    ``start`` is the number of ids before the document over all files in order; ``ids`` holds
    32-bit little-endian ids.
    """
    wanted = None if doc_ids is None else np.array(doc_ids, "i8")
    # One row for each file: their running total is small enough for a single task.
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    starts = row["before"] + np.cumsum(file.lengths) - file.lengths
                    places = np.arange(len(starts)) if wanted is None else np.flatnonzero(np.isin(file.doc_ids, wanted))
                    for at in np.array_split(places, len(places) // 500 + 1):
                        ids = [file.ids(i).astype("<u4").tobytes() for i in at.tolist()]
                        found = file.doc_ids[at]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found, pa.int64(), mask=found == NO_ID), pa.array(starts[at], pa.int64()),
                             pa.array(file.lengths[at], pa.int64()), pa.array(ids, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])

    return files.repartition(max(1, manifest.count())).mapInArrow(read, SCHEMA)
