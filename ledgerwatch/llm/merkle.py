"""Document fingerprints as Merkle trees, with DataFrame functions only.

The leaves of a document's tree are digests of its paragraphs (lines; a long one is cut into
leaves of ``LEAF_CHARS`` characters), the branches are digests of sections of about ``SECTION``
leaves, and the root, the fingerprint, is the digest of the branches. Equal roots mean equal
texts. A section ends where a leaf's digest says so, so that an insertion changes the section
or two that it touches and not all that follow. Where roots differ, comparing branches and then
the leaves below those that only one tree has locates the edit; the share of leaves in common
says how much of the text two documents share.

A missing text counts as empty; the tree of an empty text has no leaves, and two such trees are
alike. Repeated rows have equal trees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import whole_text

LEAF_CHARS = 64
SECTION = 16


def leaves(text: Column) -> Column:
    """The digests of a text's leaves, in order."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{LEAF_CHARS}}}\n*|\n+"), F.lit(0))
    return F.transform(pieces, lambda piece: F.xxhash64(piece))


def _sections(leaf_digests: Column) -> Column:
    """The leaf digests of each section as one string, in order."""
    marked = F.transform(leaf_digests, lambda digest: F.concat(
        digest.cast("string"), F.when(digest % SECTION == 0, "\n").otherwise(" ")))
    return F.filter(F.split(F.array_join(marked, ""), "\n"), lambda section: section != "")


def branches(leaf_digests: Column) -> Column:
    """The digests of a tree's sections, in order."""
    return F.transform(_sections(leaf_digests), lambda section: F.sha2(section, 256))


def root(leaf_digests: Column) -> Column:
    """The fingerprint of a tree."""
    return F.sha2(F.concat_ws(" ", branches(leaf_digests)), 256)


def likeness(a: Column, b: Column) -> Column:
    """Twice the distinct leaves that two trees share, over those of both: 0 to 1."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / F.greatest(both, F.lit(1)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once although ``use`` needs it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _leaves_apart(a: Column, b: Column) -> Column:
    """The leaves of tree ``a`` under branches that tree ``b`` does not have, as strings."""
    apart = _once(branches(b), lambda known: F.filter(
        _sections(a), lambda section: ~F.array_contains(known, F.sha2(section, 256))))
    return F.split(F.array_join(apart, " "), " +")


def edited_leaves(a: Column, b: Column) -> Column:
    """The places (from 0) of the leaves of tree ``a`` that are new against tree ``b``. Leaves under
    equal branches are not compared, and a leaf that only moved between the others is not new."""
    new = F.array_except(_leaves_apart(a, b), _leaves_apart(b, a))
    places = _once(new, lambda known: F.transform(
        a, lambda digest, i: F.when(F.array_contains(known, digest.cast("string")), i)))
    return F.filter(places, lambda place: place.isNotNull())


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the document that follows in ascending
    ``doc_id``; the first follows the last. Missing ids come last; equal ids are ordered by text.

    Ids are cut into ranges of about equal counts, and each range is put in order by itself.
    The first document of a range is also sent to the range before it.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("double").alias("id"))
    cuts = sorted(set(ids.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    cuts = cuts or [0.0]  # any single cut will do where the ids have none
    placed = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_id", outputCol="_range",
                        handleInvalid="keep").transform(docs.withColumn("_id", F.col("doc_id").cast("double")))
    firsts = sorted(placed.groupBy("_range").agg(F.min("doc_id")).collect())  # one row a range
    heads = spark.createDataFrame([(r, first, firsts[i - 1][0]) for i, (r, first) in enumerate(firsts)],
                                  "_range double, _first long, _before double")
    is_first = F.col("doc_id").eqNullSafe(F.col("_first"))
    own, sent = F.struct(F.lit(False).alias("sent"), F.col("_range").alias("at")), F.struct(F.lit(True).alias("sent"), F.col("_before").alias("at"))
    spread = (placed.join(F.broadcast(heads), "_range")
              .withColumn("_place", F.explode(F.when(is_first, F.array(own, sent)).otherwise(F.array(own)))))
    order = Window.partitionBy("_place.at").orderBy("_place.sent", F.col("doc_id").asc_nulls_last(), "text")
    return (spread.withColumn("next", F.lead(F.struct(*columns)).over(order)).filter(~F.col("_place.sent"))
            .drop("_id", "_range", "_first", "_before", "_place"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``leaves`` and ``fingerprint`` of every whole document."""
    trees = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
             .withColumn("leaves", leaves(F.col("text"))))
    return trees.withColumn("fingerprint", root(F.col("leaves")))
