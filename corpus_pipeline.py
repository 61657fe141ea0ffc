"""From raw documents to token ids: keep text in a known language, drop exact and near copies,
mix the sources to their weights and encode the rest.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with all
their columns; the last returns token ids. ``run`` writes every stage's result to the cluster's
shared folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, exact_dedup, language_id, mixing, simhash
from ledgerwatch.llm.jobs import vocabulary_file
from ledgerwatch.llm.tables import keep_rows, read_documents, whole_text
from ledgerwatch.sources.tables import stored

#: Likeness to the nearest language below which a text is taken for no language at all, and the
#: characters that it takes to judge so.
LEAST_LIKENESS, JUDGED_CHARS = 0.1, 200


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters whose text is like one of the labelled languages."""
    profiles = language_id.learn_profiles(docs)
    found = profiles.column(F.col("text"))
    if not profiles.languages:  # nothing to compare with: only texts without letters go
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    like = (F.col("_language.score") >= LEAST_LIKENESS) | (F.char_length("text") < JUDGED_CHARS)
    return (docs.withColumn("_language", found)
            .filter((F.col("_language.lang") != language_id.UNDETERMINED) & like).drop("_language"))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    groups = stored(exact_dedup.exact_groups(docs), "exact-groups")
    keys = {"doc_id": F.col("doc_id").cast("long"), "n_chars": F.char_length(whole_text()).cast("long"),
            "text_sha256": F.sha2(F.translate(whole_text(), exact_dedup.WHITE_SPACE, ""), 256)}
    return keep_rows(docs, keys, groups.filter("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near copies."""
    groups = stored(simhash.near_duplicates(docs, words=3, radius=2), "near-groups")
    return keep_rows(docs, {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64(whole_text())},
                     groups.filter("leads"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them."""
    mixed = mixing.mix(docs).filter("_mix.copies > 0")
    return mixed.withColumn("_mix", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).drop("_mix")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of every document, as 32-bit little-endian integers."""
    return bpe.encode_documents(docs, vocabulary_file("word_bpe_49k.json"), decode=False)


STAGES = [
    ("known language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
